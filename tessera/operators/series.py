"""Distributed building blocks for long per-key time series.

A plain ``Window.partitionBy(key)`` puts a whole series in one task, so a key holding a third of
the rows becomes one third of the job. These helpers split each series into time buckets (or blocks
of rows) and stitch the pieces back together with small per-bucket summaries, keeping every
partition bounded while staying exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def latest_before(data: DataFrame, queries: DataFrame, key: str, time_col: str, payload: Sequence[str],
                  strict: bool = False, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """As-of lookup: for each query row, the latest data row of the same key at or before its time.

    ``data`` has ``key``, ``time_col`` (micros, long) and ``payload`` columns; ``queries`` has ``key``,
    ``time_col`` and any other columns, which are returned along with ``_asof``: a struct of the data
    row's time and payload (ties on time resolved to the largest payload), NULL when none exists.
    With ``strict`` only data strictly earlier than the query counts.

    Data and queries are unioned and windowed per (key, time bucket); a per-bucket summary carries the
    latest data of all earlier buckets into each bucket. No partition holds more than one bucket.
    """
    value = F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in payload])
    q_rank, d_rank = (0, 1) if strict else (1, 0)
    qcols = [c for c in queries.columns if c not in (key, time_col)]
    bucket = F.floor(F.col(time_col) / F.lit(bucket_micros))
    d = data.select(key, time_col, bucket.alias("_bucket"), F.lit(d_rank).alias("_kind"), value.alias("_v"),
                    *[F.lit(None).alias(c) for c in qcols])
    q = queries.select(key, time_col, bucket.alias("_bucket"), F.lit(q_rank).alias("_kind"),
                       F.lit(None).cast(d.schema["_v"].dataType).alias("_v"), *qcols)
    both = d.unionByName(q)
    w = (Window.partitionBy(key, "_bucket").orderBy(time_col, "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.withColumn("_local", F.max("_v").over(w)).filter(F.col("_kind") == q_rank)
    summary = both.groupBy(key, "_bucket").agg(F.max("_v").alias("_bucket_max"))
    prior = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_bucket", F.max("_bucket_max").over(prior).alias("_carry"))
    return (local.join(carry, [key, "_bucket"], "left")
            .select(key, time_col, *qcols, F.greatest(F.col("_local"), F.col("_carry")).alias("_asof")))


def row_sequence(df: DataFrame, key: str, order: Sequence[Column], bucket: Column) -> DataFrame:
    """Add ``_seq``: the 0-based position of each row in its key's series, contiguous and exact.

    Positions are numbered within (key, bucket) and offset by the row counts of the key's earlier
    buckets, taken from a one-row-per-bucket summary.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    ranked = b.withColumn("_r", F.row_number().over(w) - 1)
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ranked.join(offsets, [key, "_bucket"]).withColumn("_seq", F.col("_off") + F.col("_r")) \
        .drop("_bucket", "_r", "_off")


def with_halo(df: DataFrame, key: str, lookback: int, lookahead: int, block: int = 8192) -> DataFrame:
    """Split each series (numbered by ``_seq``) into blocks of ``block`` rows plus copied neighbours.

    Adds ``_block`` and ``_halo``: each block also holds the ``lookback`` rows before it and the
    ``lookahead`` rows after it (as halo copies), so windows partitioned by (key, block) see every row
    a frame of that reach needs. Drop the halo rows after the window.
    """
    blk = F.floor(F.col("_seq") / F.lit(block))
    pos = F.col("_seq") - blk * F.lit(block)
    home = df.withColumn("_block", blk).withColumn("_halo", F.lit(False))
    ahead = df.filter(pos >= F.lit(block - lookback)).withColumn("_block", blk + 1).withColumn("_halo", F.lit(True))
    behind = df.filter(pos < F.lit(lookahead)).withColumn("_block", blk - 1).withColumn("_halo", F.lit(True))
    return home.unionByName(ahead).unionByName(behind)
