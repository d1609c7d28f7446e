"""Steps of a job written to the shared folder, so that later steps neither repeat them nor depend on lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.sources.store import shared_root


#: Spark's setting to delete a query's shuffle files as soon as it ends, instead of when its plan is garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``frame`` as a Parquet table of its own in the shared folder, once, and read it back.

    With ``free_shuffles`` the files that the step shuffled are deleted with its end. Jobs that shuffle more than
    they read then need room for one step at a time.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/steps/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    if free_shuffles:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
