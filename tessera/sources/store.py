"""Stored tables, views, models and stream state of one dataset.

Every job that "stores" a stage writes it as a Parquet table under a workspace folder and registers
it in the session catalog, so later stages read the written files instead of recomputing the lineage.
The workspace lives under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
session's checkpoint directory). When neither is set, a local session uses its warehouse folder; on a cluster
that folder may be local to each machine, so a job stops there instead.
Each input folder gets its own workspace and catalog database, so jobs over different datasets never
overwrite each other.
"""

from __future__ import annotations

import hashlib
import logging
import os
import re

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def _dataset_id(data_dir: str) -> str:
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = re.sub(r"[^0-9a-zA-Z]+", "_", norm.rstrip("/").split("/")[-1]).strip("_").lower() or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{base}_{digest}"


class Workspace:
    """Named stored tables, views, models and stream folders of one dataset."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.id = _dataset_id(data_dir)
        self.root = f"{(root or shared_root(spark)).rstrip('/')}/tessera/{self.id}"
        self.database = f"tessera_{self.id}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    # -- tables ---------------------------------------------------------------------------------------
    def path(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             sort_within: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` (idempotent) and return a scan of the written table."""
        if sort_within:
            # The writer keeps this order only if the partition columns lead it.
            df = df.sortWithinPartitions(*(partition_by or []), *sort_within)
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path("tables", name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def ensure_table(self, name: str, schema: str, partition_by: list[str] | None = None) -> None:
        """Create an empty table with ``schema`` unless it exists."""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema}) USING parquet{parts} "
            f"LOCATION '{self.path('tables', name)}'"
        )

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace those partitions of table ``name`` that ``df`` has rows for; columns go by position."""
        # The write option has no effect on insertInto, and a stream's batches have a session of their own.
        conf, setting = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(setting)
        conf.set(setting, "dynamic")
        try:
            df.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            conf.set(setting, before)

    def replace_view(self, name: str, select_sql: str) -> DataFrame:
        """``CREATE OR REPLACE VIEW`` stored in the catalog; the body may name this workspace's tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        return self.spark.table(self.qualified(name))

    def temp_view(self, df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def source(self, name: str) -> str:
        """SQL reference to a raw input table, usable inside stored views."""
        return f"parquet.`{self.data_dir.rstrip('/')}/{name}.parquet`"

    # -- other state ----------------------------------------------------------------------------------
    def model_path(self, name: str) -> str:
        return self.path("models", name)

    def stream_path(self, name: str) -> str:
        return self.path("streams", name)

    def export_path(self, name: str) -> str:
        return self.path("exports", name)


def report(job: str, **counts) -> None:
    """Log the row counts a job reports (collected through observations, not extra scans)."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
