"""Helpers shared by the streaming jobs.

Sinks that receive two outputs from one micro-batch (rows and quarantine) write each batch into its
own ``batch_id`` partition with dynamic partition overwrite. A batch replayed after a failure carries
the same id and the same rows, so it replaces its earlier attempt instead of adding to it; together
with the checkpointed source offsets this gives exactly-once tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STREAM_VERSION = "v1"


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table's Parquet files read as a stream, in file order.

    A table stored as a folder of part files streams that folder, so files added to it later are
    picked up by the next run; a table stored as one file streams that file alone.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace partition ``batch_id`` of the Parquet table at ``path`` with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batches of a batch-keyed table, or those before a batch (an empty frame when there are none)."""
    try:
        batches = spark.read.parquet(path)
        return (batches if before is None else batches.where(F.col("batch_id") < before)).drop("batch_id")
    except AnalysisException as error:
        # Nothing was written yet, or only batches without rows.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` run has taken everything in.

    With ``timeout_s``, a run that takes longer is stopped and ``TimeoutError`` raised, so that a partial table is
    never taken for the whole result; the next run resumes where it stopped. A failure inside the query is raised too.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name} was still running after {timeout_s} s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")
