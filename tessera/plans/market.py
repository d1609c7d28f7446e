"""Jobs over live price ticks and one-minute price bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date
from tessera.models import metrics, moments, train
from tessera.models.explain import linear_attributions
from tessera.operators import market, quality
from tessera.sources.store import Workspace, report
from tessera.sources.tables import scan
from tessera.streaming.runner import STREAM_VERSION, drain, table_stream

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
FILES_PER_DATE = 8
TRAINING_ROWS = 10_000
DIRECTION_FEATURES = ["ret_1", "lag_1_close", "lag_5_close", "ma_5_close", "ma_5_volume", "volatility_5"]


def _ticks(ws: Workspace) -> DataFrame:
    return scan(ws.spark, ws.data_dir, "price_ticks")


def _bars(ws: Workspace) -> DataFrame:
    return scan(ws.spark, ws.data_dir, "price_bars")


def curated_bars(ws: Workspace) -> DataFrame:
    # A date's bars meet in a few tasks, so that each date gets a few files instead of one from every task.
    bars = market.curate_bars(_bars(ws)).repartition("bar_date", F.pmod(F.xxhash64("symbol"), F.lit(FILES_PER_DATE)))
    return ws.save(bars, "price_bars_curated", partition_by=["bar_date"],
                   sort_within=["close", "volume"])


def price_bars_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and minute, zero volume dropped; stored by date, clustered by close and volume."""
    return curated_bars(Workspace(spark, data_dir)).select(
        "symbol", "bar_time", "bar_date", "open", "high", "low", "close", "volume")


PRICE_BARS_CURATE_SQL = """
SELECT symbol, bar_time, CAST(bar_time AS DATE) AS bar_date, o AS open, h AS high, l AS low, c AS close, v AS volume
FROM (SELECT symbol, timezone('UTC', datetime) AS bar_time, "Open" AS o, "High" AS h, "Low" AS l, "Close" AS c, "Volume" AS v,
  row_number() OVER (PARTITION BY symbol, datetime ORDER BY "Volume" DESC, "Close" DESC NULLS LAST, "Open" DESC,
                     "High" DESC, "Low" DESC) AS rn
  FROM price_bars WHERE "Volume" > 0) WHERE rn = 1
"""


def bar_series_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.series_checks(_bars(Workspace(spark, data_dir)))


BAR_SERIES_CHECKS_SQL = """
SELECT symbol, count(*)::BIGINT AS bar_rows, (count(*) - count(DISTINCT datetime))::BIGINT AS duplicate_rows,
  min(datetime) AS first_bar, max(datetime) AS last_bar,
  (date_diff('minute', min(datetime), max(datetime)) + 1 - count(DISTINCT date_trunc('minute', datetime)))::BIGINT AS missing_minutes,
  count(*) FILTER (WHERE "Open" < 0 OR "High" < 0 OR "Low" < 0 OR "Close" < 0)::BIGINT AS negative_price_rows,
  count(*) FILTER (WHERE "Close" IS NULL)::BIGINT AS null_close_rows,
  count(*) FILTER (WHERE "Volume" = 0)::BIGINT AS zero_volume_rows
FROM price_bars GROUP BY symbol
"""


def features_of_bars(ws: Workspace) -> DataFrame:
    return market.bar_features(curated_bars(ws))


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of_bars(Workspace(spark, data_dir))


BAR_FEATURES_SQL = """
WITH c AS (SELECT * FROM (SELECT symbol, timezone('UTC', datetime) AS bar_time, "Close" AS close, "Volume" AS volume,
  row_number() OVER (PARTITION BY symbol, datetime ORDER BY "Volume" DESC, "Close" DESC NULLS LAST, "Open" DESC,
                     "High" DESC, "Low" DESC) AS rn FROM price_bars WHERE "Volume" > 0) WHERE rn = 1),
l AS (SELECT *, lag(close, 1) OVER w AS lag_1_close, lag(close, 5) OVER w AS lag_5_close,
  avg(close) OVER f AS ma_5_close, avg(volume) OVER f AS ma_5_volume, lead(close, 1) OVER w AS next_close
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY bar_time), f AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN lag_1_close <> 0 THEN close / lag_1_close - 1 END AS ret_1 FROM l)
SELECT symbol, bar_time, close, ret_1, lag_1_close, lag_5_close, ma_5_close, ma_5_volume,
  stddev_samp(ret_1) OVER (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility_5,
  next_close, CAST(CASE WHEN next_close IS NULL OR close IS NULL THEN NULL WHEN next_close > close THEN 1 ELSE 0 END AS BIGINT) AS up_next_min
FROM r
"""


def bar_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic next-minute direction model; per symbol the last 20% of bar time is held out."""
    ws = Workspace(spark, data_dir)
    feats = ws.save(features_of_bars(ws), "bar_features").filter(F.col("up_next_min").isNotNull())
    rows = market.with_held_out_tail(feats)
    model, m, _, meta = train.train_classifier(rows, "up_next_min", DIRECTION_FEATURES, F.col("held_out"))
    train.store(ws, "bar_direction_classifier", model, meta)
    return metrics.classification_frame(spark, m)


def next_close_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear forecasts of the next closing price, one model per symbol, beside a forecast of no change.

    Models of all symbols come from one aggregation of their training rows. Missing features take the symbol's
    training mean. The models with their errors and the held-out predictions are stored.
    """
    ws = Workspace(spark, data_dir)
    names = DIRECTION_FEATURES
    rows = market.with_held_out_tail(features_of_bars(ws).where("next_close IS NOT NULL").select("symbol", "bar_time", "close", "next_close", *names))
    rows = ws.save(rows, "next_close_rows")
    means = rows.where("NOT held_out").groupBy("symbol").agg(*[F.avg(name).alias(f"mean_{name}") for name in names])
    filled = rows.join(means, "symbol").withColumns({name: F.coalesce(name, f"mean_{name}", F.lit(0.0)) for name in names})
    sums = filled.where("NOT held_out").groupBy("symbol").agg(*moments.moments([*names, "next_close"]))
    fits = [(row["symbol"], *moments.solve(moments.merged([row]), len(names), unique=False)) for row in sums.collect()]  # one row a symbol
    models = spark.createDataFrame(fits, "symbol string, intercept double, weights array<double>")
    prediction = sum((F.col(name) * F.get("weights", F.lit(i)) for i, name in enumerate(names)), F.col("intercept"))
    predicted = ws.save(filled.where("held_out").join(models, "symbol").select(
        "symbol", "bar_time", "close", "next_close", prediction.alias("predicted_close")), "next_close_predictions")
    error, spread = F.col("next_close") - F.col("predicted_close"), F.var_pop("next_close")
    scores = predicted.groupBy("symbol").agg(
        F.count("*").alias("held_out_rows"), F.avg(F.abs(error)).alias("mean_absolute_error"), F.avg(error * error).alias("mean_squared_error"),
        F.when(spread > 0, 1 - F.avg(error * error) / spread).alias("r2_score"),
        F.avg(F.abs(F.col("next_close") - F.col("close"))).alias("naive_mean_absolute_error"))
    return ws.save(models.join(scores, "symbol"), "next_close_models").select(scores.columns)


def tick_ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.ohlc_candles(_ticks(Workspace(spark, data_dir)))


TICK_OHLC_CANDLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM price_ticks WHERE price_usd IS NOT NULL)
SELECT asset, time_bucket(INTERVAL 1 HOUR, ingestion_time) AS window_start,
  min({'t': ingestion_time, 'p': price_usd}).p AS open, max(price_usd) AS high, min(price_usd) AS low,
  max({'t': ingestion_time, 'p': price_usd}).p AS close, count(*)::BIGINT AS tick_count
FROM t GROUP BY 1, 2
"""


def tick_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_changes(_ticks(Workspace(spark, data_dir)))


TICK_PRICE_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT asset, ingestion_time, price_usd FROM price_ticks WHERE price_usd IS NOT NULL)
SELECT a.asset, a.ingestion_time, a.price_usd,
  a.price_usd - (SELECT max({'t': b.ingestion_time, 'p': b.price_usd}).p FROM t b WHERE b.asset = a.asset AND b.ingestion_time <= a.ingestion_time - INTERVAL 1 MINUTE) AS change_1m,
  a.price_usd - (SELECT max({'t': b.ingestion_time, 'p': b.price_usd}).p FROM t b WHERE b.asset = a.asset AND b.ingestion_time <= a.ingestion_time - INTERVAL 5 MINUTE) AS change_5m,
  a.price_usd - (SELECT max({'t': b.ingestion_time, 'p': b.price_usd}).p FROM t b WHERE b.asset = a.asset AND b.ingestion_time <= a.ingestion_time - INTERVAL 60 MINUTE) AS change_60m
FROM t a
"""


def price_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ticks through a checkpointed stream, then fill failed polls from the last good tick.

    The stream appends raw ticks partitioned by ingestion date (an exactly-once file sink, so a restart adds nothing
    twice). Only dates with new ticks are filled again, and those whose first failed polls draw on them; a late
    tick thus rewrites the stretch that it changes, and a run without news rewrites nothing.
    """
    ws = Workspace(spark, data_dir)
    base = f"{ws.stream_path('price_ticks')}/{STREAM_VERSION}"
    landed_path = f"{base}/landed"
    stream = table_stream(spark, data_dir, "price_ticks").withColumn("ingestion_date", utc_date("ingestion_time"))
    query = (stream.writeStream.format("parquet").option("path", landed_path).partitionBy("ingestion_date")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
             .queryName("price_tick_landing").start())
    drain(query)
    values = "price_usd double, change_percent_24h double, volume_usd_24h double"
    ws.ensure_table("price_ticks_landed", f"ingestion_time timestamp, asset string, {values}, filled boolean, ingestion_date date", ["ingestion_date"])
    ws.ensure_table("price_tick_days", f"asset string, last_priced struct<ingestion_time timestamp, {values}>, begins_failed boolean, "
                                       "ingestion_date date", ["ingestion_date"])
    landed, filled, days = spark.read.parquet(landed_path), ws.table("price_ticks_landed"), ws.table("price_tick_days")

    # Every landed tick has one row in the filled table, so a date with other counts has news.
    counts = [dict(table.groupBy("ingestion_date").count().collect()) for table in (landed, filled)]
    stale = [date for date, rows in counts[0].items() if counts[1].get(date) != rows]
    if stale:
        fresh = market.tick_days(landed.where(F.col("ingestion_date").isin(stale)))
        ws.replace_partitions(fresh.select(*days.columns), "price_tick_days")
        days = ws.table("price_tick_days")
        dates = sorted({*stale, *(row[0] for row in market.dates_filled_from(days, stale).collect())})
        report("price_tick_ingest", dates_filled=len(dates))
        again = market.fill_failed_polls(landed.where(F.col("ingestion_date").isin(dates)).drop("ingestion_date"), days)
        ws.replace_partitions(again.select(*filled.columns), "price_ticks_landed")
    return ws.table("price_ticks_landed").select("ingestion_time", "ingestion_date", "asset", *market.TICK_VALUES, "filled")


PRICE_TICK_INGEST_SQL = """
WITH good AS (SELECT asset, ingestion_time, price_usd, change_percent_24h, volume_usd_24h FROM price_ticks
  WHERE price_usd IS NOT NULL),
t AS (SELECT p.*, (SELECT max({'t': g.ingestion_time, 'p': g.price_usd, 'c': g.change_percent_24h, 'v': g.volume_usd_24h})
    FROM good g WHERE g.asset = p.asset AND g.ingestion_time < p.ingestion_time) AS last_good FROM price_ticks p)
SELECT ingestion_time, CAST(timezone('UTC', ingestion_time) AS DATE) AS ingestion_date, asset,
  CASE WHEN price_usd IS NOT NULL THEN price_usd ELSE last_good.p END AS price_usd,
  CASE WHEN price_usd IS NOT NULL THEN change_percent_24h ELSE last_good.c END AS change_percent_24h,
  CASE WHEN price_usd IS NOT NULL THEN volume_usd_24h ELSE last_good.v END AS volume_usd_24h,
  price_usd IS NULL AS filled
FROM t
"""


def combined_features(ws: Workspace, as_of: dt.datetime = AS_OF) -> DataFrame:
    return market.tick_bar_features(_ticks(ws), _bars(ws), as_of)


def tick_bar_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return combined_features(Workspace(spark, data_dir), as_of)


TICK_BAR_FEATURES_SQL = """
WITH b AS (SELECT symbol, max({'t': datetime, 'c': "Close", 'v': "Volume", 'o': "Open", 'h': "High", 'l': "Low"}) AS m
  FROM price_bars WHERE "Close" IS NOT NULL GROUP BY symbol)
SELECT t.ingestion_time, t.asset, t.price_usd, coalesce(t.change_percent_24h, 0) AS streaming_change_24h,
  coalesce(t.volume_usd_24h, 0) AS streaming_volume_24h, coalesce(b.m.c, 0) AS batch_latest_close,
  coalesce(b.m.v, 0) AS batch_latest_volume, coalesce(b.m.o, 0) AS batch_latest_open, coalesce(b.m.h, 0) AS batch_latest_high,
  coalesce(b.m.l, 0) AS batch_latest_low,
  CAST(trunc((epoch_us(t.ingestion_time) - epoch_us(timezone('UTC', b.m.t))) / 60000000.0) AS BIGINT) AS minutes_since_batch
FROM price_ticks t JOIN b ON b.symbol = t.asset
WHERE t.price_usd IS NOT NULL AND t.ingestion_time >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
"""


def train_price_model(ws: Workspace) -> dict:
    feats = combined_features(ws)
    newest = feats.orderBy(F.desc("ingestion_time"), F.asc("asset")).limit(TRAINING_ROWS)
    newest = ws.save(newest, "price_training_rows")
    model, m, _, meta = train.train_regressor(newest, "price_usd", market.TICK_FEATURES,
                                              train.hash_split(newest, newest.columns))
    m = {**m, "fit_grade": metrics.fit_grade(m["r2_score"])}
    meta["metrics"] = m
    train.store(ws, "bitcoin_combined_predictor", model, meta)
    return m


def price_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear price model on the newest 10,000 combined rows; graded held-out metrics."""
    return metrics.regression_frame(spark, train_price_model(Workspace(spark, data_dir)), grade=True)


def _price_model(ws: Workspace):
    return train.ensure(ws, "bitcoin_combined_predictor", lambda: train_price_model(ws))


def prediction_errors(ws: Workspace) -> DataFrame:
    """Combined rows scored by the saved price model; the tick's raw 24h change rides along."""
    model, _ = _price_model(ws)
    scored = model.transform(market.tick_bar_features(_ticks(ws), _bars(ws), AS_OF, carry=["change_percent_24h"]))
    err = F.abs(F.col("price_usd") - F.col("prediction"))
    return scored.select(
        "ingestion_time", "asset", F.col("price_usd").alias("actual_price"), F.col("prediction").alias("predicted_price_usd"),
        err.alias("prediction_error"),
        F.when(F.col("price_usd") != 0, F.round(err * 100 / F.col("price_usd"), 2)).alias("error_percentage"),
        "change_percent_24h", "batch_latest_close")


def price_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combined row scored by the saved price model, with absolute and percent errors."""
    return prediction_errors(Workspace(spark, data_dir))


def price_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the saved price model is off on average, per asset; repeated ticks count as often as they occur."""
    return price_prediction_errors(spark, data_dir).groupBy("asset").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("prediction_error").alias("average_absolute_error"),
        F.avg("error_percentage").alias("average_error_percentage"))


def price_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the five newest rows explained: baseline plus the five largest signed attributions."""
    ws = Workspace(spark, data_dir)
    model, meta = _price_model(ws)
    newest = market.latest_per(combined_features(ws), "asset", [F.desc("ingestion_time")], 5)
    return linear_attributions(model, meta, newest, ["ingestion_time", "asset"], top_k=5)


def predictions(ws: Workspace) -> DataFrame:
    newest = market.latest_per(prediction_errors(ws), "asset", [F.desc("ingestion_time"), F.asc("predicted_price_usd")], 25)
    view = newest.select(F.col("ingestion_time").alias("prediction_time"), "asset", "actual_price",
                         F.col("predicted_price_usd").alias("predicted_price"),
                         F.col("prediction_error").alias("average_absolute_error"))
    return ws.temp_view(view, "predictions_view")


def predictions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 25 predictions per asset with their errors, as a temporary view."""
    return predictions(Workspace(spark, data_dir))


def latest_ml_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    view = predictions(Workspace(spark, data_dir))
    newest = market.latest_per(view, "asset", [F.desc("prediction_time"), F.asc("predicted_price")], 1)
    return newest.select("asset", "prediction_time", "predicted_price", "average_absolute_error")


def latest_live_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.latest_live_price(_ticks(Workspace(spark, data_dir)))


LATEST_LIVE_PRICE_SQL = """SELECT asset, max({'t': ingestion_time, 'p': price_usd}).t AS ingestion_time,
  max({'t': ingestion_time, 'p': price_usd}).p AS price_usd FROM price_ticks GROUP BY asset"""

# Stored view: every tick beside its asset's newest batch close (NULL close kept).
REALTIME_VS_BATCH_VIEW = """
SELECT t.ingestion_time, t.asset, t.price_usd, b.last_batch_close
FROM {ticks} t LEFT JOIN (
  SELECT symbol, max(named_struct('time', datetime, 'close', Close)).close AS last_batch_close
  FROM {bars} GROUP BY symbol) b ON t.asset = b.symbol
"""


def realtime_vs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick with its asset's latest batch close, published as a stored view."""
    ws = Workspace(spark, data_dir)
    return ws.replace_view("realtime_vs_batch", REALTIME_VS_BATCH_VIEW.format(ticks=ws.source("price_ticks"),
                                                                               bars=ws.source("price_bars")))


REALTIME_VS_BATCH_SQL = """
SELECT t.ingestion_time, t.asset, t.price_usd, b.last_batch_close FROM price_ticks t LEFT JOIN (
  SELECT symbol, max({'t': datetime, 'c': "Close"}).c AS last_batch_close FROM price_bars GROUP BY symbol) b
ON t.asset = b.symbol"""


def price_input_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL counts of the bar inputs and the tick count, with a warning flag for too few ticks."""
    ws = Workspace(spark, data_dir)
    streaming = _ticks(ws).count()
    c = quality.completeness(_bars(ws), ["Close", "Volume", "Open", "High", "Low"])
    return c.select("total_rows", "close_not_null", "volume_not_null", "open_not_null", "high_not_null", "low_not_null",
                    F.round(F.col("close_not_null") * 100.0 / F.col("total_rows"), 1).alias("close_pct"),
                    F.round(F.col("volume_not_null") * 100.0 / F.col("total_rows"), 1).alias("volume_pct"),
                    F.lit(streaming).cast("bigint").alias("streaming_count"), F.lit(streaming >= 10).alias("enough_ticks"))


PRICE_INPUT_COMPLETENESS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count("Close")::BIGINT AS close_not_null, count("Volume")::BIGINT AS volume_not_null,
  count("Open")::BIGINT AS open_not_null, count("High")::BIGINT AS high_not_null, count("Low")::BIGINT AS low_not_null,
  round(100.0 * count("Close") / count(*), 1) AS close_pct, round(100.0 * count("Volume") / count(*), 1) AS volume_pct,
  (SELECT count(*) FROM price_ticks)::BIGINT AS streaming_count, (SELECT count(*) FROM price_ticks) >= 10 AS enough_ticks
FROM price_bars"""


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price deviation, volume trend, direction hit rate and batch gap per asset."""
    ws = Workspace(spark, data_dir)
    return market.market_kpis(_ticks(ws), _bars(ws))
