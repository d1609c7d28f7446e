"""Streaming telemetry: message ingest with quarantine, online velocity scoring, landing-zone model updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date
from tessera.models import moments
from tessera.sources.store import Workspace
from tessera.sources.telemetry import REALTIME_FIELDS, TELEMETRY_SCHEMA, parse_messages
from tessera.streaming.runner import STREAM_VERSION, drain, read_batches, table_stream, write_batch

REALTIME_COLUMNS = ["message_id", "publish_time"] + [n for n, _ in REALTIME_FIELDS]
REALTIME_SCHEMA = "message_id string, publish_time timestamp, " + ", ".join(
    f"{n} {t.simpleString()}" for n, t in REALTIME_FIELDS)
REALTIME_TABLE, QUARANTINE_TABLE = "realtime_flight_data", "quarantined_messages"
QUARANTINE_SCHEMA = "message_id string, publish_time timestamp, data string"


def ingest_messages(ws: Workspace, files_per_batch: int | None = None, timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Consume the message table as a stream into the tables ``realtime_flight_data`` and ``quarantined_messages``.

    Both are tables of the workspace's database, created when they are missing. Returns them as they stand after the
    run. A batch that is played again replaces its first attempt, and a re-run resumes from the checkpoint, so
    the tables never hold a message twice unless it was delivered twice.
    """
    ws.ensure_table(REALTIME_TABLE, f"{REALTIME_SCHEMA}, batch_id bigint", ["batch_id"])
    ws.ensure_table(QUARANTINE_TABLE, f"{QUARANTINE_SCHEMA}, batch_id bigint", ["batch_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        ws.replace_partitions(parsed.filter(~F.col("_bad")).select(*REALTIME_COLUMNS, "batch_id"), REALTIME_TABLE)
        ws.replace_partitions(parsed.filter(F.col("_bad")).select("message_id", "publish_time", "data", "batch_id"), QUARANTINE_TABLE)
        parsed.unpersist()

    query = (table_stream(ws.spark, ws.data_dir, "state_messages", files_per_batch).writeStream
             .foreachBatch(sink).option("checkpointLocation", f"{ws.stream_path('telemetry_ingest')}/{STREAM_VERSION}/checkpoint")
             .trigger(availableNow=True).queryName("telemetry_ingest").start())
    drain(query, timeout_s)
    for name in (REALTIME_TABLE, QUARANTINE_TABLE):
        ws.spark.catalog.refreshTable(ws.qualified(name))
    return ws.table(REALTIME_TABLE).drop("batch_id"), ws.table(QUARANTINE_TABLE).drop("batch_id")


def count_traffic(ws: Workspace, files_per_batch: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Keep the table ``live_traffic``, airborne aircraft per quarter of an hour and country, up to date with the messages.

    Messages may come late, or again in a later batch. So each batch's airborne states are stored by day, and the days that
    it touches are counted anew from all states stored for them; other days are not read. A batch that is played again
    replaces its first attempt. Returns the table as it stands after the run.
    """
    ws.ensure_table("airborne_states", "message_id string, icao24 string, origin_country string, velocity double, "
                    "window_start timestamp, day date, batch_id bigint", ["day", "batch_id"])
    ws.ensure_table("live_traffic", "window_start timestamp, origin_country string, aircraft bigint, messages bigint, "
                    "mean_velocity double, day date", ["day"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        states = parse_messages(batch).where("NOT _bad AND NOT on_ground AND icao24 IS NOT NULL AND sensor_timestamp IS NOT NULL")
        states = states.dropDuplicates(["message_id"]).withColumn("window_start", F.window("sensor_timestamp", "15 minutes")["start"])
        ws.replace_partitions(states.select("message_id", "icao24", "origin_country", "velocity", "window_start",
                                            utc_date("window_start"), F.lit(batch_id).cast("bigint")), "airborne_states")
        session = batch.sparkSession
        session.catalog.refreshTable(ws.qualified("airborne_states"))
        stored = session.table(ws.qualified("airborne_states"))
        touched = [row["day"] for row in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        counts = stored.where(F.col("day").isin(touched)).dropDuplicates(["day", "message_id"]).groupBy("window_start", "origin_country", "day").agg(
            F.count_distinct("icao24").alias("aircraft"), F.count("*").alias("messages"), F.avg("velocity").alias("mean_velocity"))
        ws.replace_partitions(counts.select("window_start", "origin_country", "aircraft", "messages", "mean_velocity", "day"), "live_traffic")

    query = (table_stream(ws.spark, ws.data_dir, "state_messages", files_per_batch).writeStream
             .foreachBatch(sink).option("checkpointLocation", f"{ws.stream_path('live_traffic')}/{STREAM_VERSION}/checkpoint")
             .trigger(availableNow=True).queryName("live_traffic").start())
    drain(query, timeout_s)
    ws.spark.catalog.refreshTable(ws.qualified("live_traffic"))
    return ws.table("live_traffic").drop("day")


def score_messages(spark: SparkSession, data_dir: str, root: str, model: PipelineModel,
                   timeout_s: float | None = None) -> DataFrame:
    """Predict velocity for each good message as it arrives; geo altitude feeds the altitude feature."""
    base = f"{root}/{STREAM_VERSION}"
    stream = parse_messages(table_stream(spark, data_dir, "state_messages")).filter(~F.col("_bad"))
    scored = model.transform(stream.withColumn("altitude", F.col("geo_altitude")))
    pred = F.col("prediction")
    out = scored.select("message_id", "icao24", "sensor_timestamp", "velocity",
                        F.when(~F.isnan(pred), pred).alias("predicted_velocity"))
    query = (out.writeStream.format("parquet").option("path", f"{base}/scored")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
             .queryName("telemetry_scoring").start())
    drain(query, timeout_s)
    return spark.read.parquet(f"{base}/scored")


def landing_zone_update(spark: SparkSession, folder: str, root: str, usable: Callable[[DataFrame], DataFrame], features: list[str],
                        label: str, polls_per_update: int = 25, bytes_per_batch: int = 1 << 30, timeout_s: float | None = None) -> DataFrame:
    """Keep a linear model of ``label`` up to date with newly landed JSON files of states.

    Each micro-batch is added to the growing table and summarized once, poll by poll. The model is updated after every
    ``polls_per_update`` polls, oldest first, and solved from the summaries so far, so earlier files are never read again.
    The predictions of an update's ``usable`` rows are stored with the number of rows behind the model. A micro-batch holds
    many updates, so that many polls don't make many small jobs. A poll that lands again counts only once.
    """
    base = f"{root}/{STREAM_VERSION}"
    paths = {name: f"{base}/{name}" for name in ("polls", "telemetry", "summaries", "predictions")}
    columns = [*features, label]
    summary = "rows bigint, means array<double>, covariances array<double>"
    weights = [f"__weight_{i}" for i in range(len(features))]

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        return read_batches(spark, paths[name], schema, before=batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(earlier("polls", "poll_id bigint", batch_id), "poll_id", "left_anti").dropDuplicates(["poll_id", "state_index"])
        write_batch(fresh, batch_id, paths["telemetry"])
        try:
            landed = spark.read.parquet(f"{paths['telemetry']}/batch_id={batch_id}")
        except AnalysisException:
            return  # nothing new in these files
        write_batch(landed.select("poll_id").distinct(), batch_id, paths["polls"])
        rows = usable(landed)
        # One summary per poll of this batch: its updates are solved from them here.
        polls = rows.groupBy("poll_id").agg(F.min("query_time").alias("query_time"), *moments.moments(columns)).collect()
        polls.sort(key=lambda poll: (poll["query_time"], poll["poll_id"]))
        total = moments.merged(earlier("summaries", summary, batch_id).collect())
        fits = []
        for start in range(0, len(polls), polls_per_update):
            update = polls[start:start + polls_per_update]
            total = moments.merged(update, total)
            fit = moments.solve(total, len(features))
            fits += [(poll["poll_id"], total.rows, fit.intercept, *fit.coefficients) for poll in update]
        own = moments.merged(polls)
        write_batch(spark.createDataFrame([(own.rows, own.means.tolist(), own.covariances.ravel().tolist())] if own else [], summary),
                    batch_id, paths["summaries"])
        models = spark.createDataFrame(fits, f"poll_id bigint, training_rows bigint, __intercept double, {', '.join(f'{w} double' for w in weights)}")
        prediction = sum((F.col(name) * F.col(weight) for name, weight in zip(features, weights)), F.col("__intercept"))
        write_batch(rows.join(F.broadcast(models), "poll_id").select(
            "poll_id", "icao24", "time", label, prediction.alias(f"predicted_{label}"), "training_rows"), batch_id, paths["predictions"])

    stream = (spark.readStream.schema(f"{TELEMETRY_SCHEMA}, state_index bigint, query_time bigint, poll_id bigint")
              .option("maxBytesPerTrigger", bytes_per_batch).json(folder))
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).queryName("landing_zone").start())
    drain(query, timeout_s)
    return read_batches(spark, paths["predictions"], f"poll_id bigint, icao24 string, time bigint, {label} double, "
                                                     f"predicted_{label} double, training_rows bigint")
