"""Named models: a saved ``PipelineModel`` plus a metadata record beside it.

The record keeps what later jobs need without retraining: held-out metrics, feature list, label
type, training means and the per-iteration loss. Both are written through Spark, so they land on the
shared file system the workspace uses.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

FORMAT = 2


def save_model(spark: SparkSession, path: str, model: PipelineModel, meta: dict) -> None:
    model.write().overwrite().save(f"{path}/pipeline")
    record = json.dumps({**meta, "format": FORMAT}, default=str)
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_meta(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.text(f"{path}/meta").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not rows:
        return None
    meta = json.loads(rows[0][0])
    return meta if meta.get("format") == FORMAT else None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")
