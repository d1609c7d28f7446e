"""Data-quality checks: counts, missingness, duplicates, outliers, winsorizing and rule flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import pct

SESSION_KEY = ["user_id", "movie_id", "watch_date", "device_type"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` per table: one aggregate per table, stacked."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missingness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``total_rows`` and ``pct_<col>_missing`` for each column, in one pass."""
    total = F.count(F.lit(1))
    return df.agg(total.alias("total_rows"),
                  *[pct(F.count_if(F.col(c).isNull()), total).alias(f"pct_{c}_missing") for c in cols])


def missingness_by(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group of ``by``: rows, rows missing ``col`` and their percentage, worst first."""
    total = F.count(F.lit(1))
    missing = F.count_if(F.col(col).isNull())
    return (df.groupBy(by)
            .agg(total.alias("total_rows"), missing.alias("missing_count"), pct(missing, total).alias("pct_missing"))
            .orderBy(F.desc("pct_missing")))


def duplicate_groups(df: DataFrame, keys: Sequence[str], top: int | None = 20) -> DataFrame:
    """Keys seen more than once with ``duplicate_count``, most repeated first (NULL keys equal)."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count")).filter("duplicate_count > 1")
    order = [F.desc("duplicate_count")] + [F.col(k).asc_nulls_first() for k in keys]
    out = out.orderBy(*order)
    return out.limit(top) if top else out


def dedup_keep_best(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per key: the largest ``prefer`` values, compared in order, NULL lowest.

    Implemented as a grouped ``max`` over a struct, so equal rows combine map-side before the shuffle
    and no group is ever sorted whole. Rows tied on every ``prefer`` column must be equal for the choice
    to be free; the remaining columns ride along inside the struct.
    """
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in list(prefer) + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) for c in df.columns if c in keys],
                      *[F.col(f"_best.{c}").alias(c) for c in list(prefer) + rest]).select(*df.columns)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> list[float | None]:
    """Approximate quantiles (rank error at most n / accuracy) of the non-NULL values, as scalars."""
    row = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q")).first()
    q = row["q"]
    return [None] * len(probs) if q is None else list(q)


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, fences and the count and share of rows strictly outside them."""
    q1, q3 = quantiles(df, col, [0.25, 0.75])
    if q1 is None:
        lo = hi = iqr = None
    else:
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
    total = F.count(F.lit(1))
    outside = F.count_if((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi))) if lo is not None else F.lit(0)
    return df.agg(
        F.lit(q1).cast("double").alias("Q1"), F.lit(q3).cast("double").alias("Q3"),
        F.lit(iqr).cast("double").alias("IQR"),
        F.lit(lo).cast("double").alias("lower_bound"), F.lit(hi).cast("double").alias("upper_bound"),
        total.alias("total_rows"), outside.cast("bigint").alias("outlier_count"),
        pct(outside, total).alias("pct_outliers"))


def winsorize(df: DataFrame, col: str, out_col: str, lo: float = 0.01, hi: float = 0.99
              ) -> tuple[DataFrame, float | None, float | None]:
    """Add ``out_col`` = ``col`` capped at its ``lo`` and ``hi`` quantiles; NULL stays NULL.

    The bounds are computed once and inlined as literals, so every row uses the same pair.
    """
    p_lo, p_hi = quantiles(df, col, [lo, hi])
    c = F.col(col)
    capped = F.when(c.isNull(), F.lit(None)).when(c < F.lit(p_lo), F.lit(p_lo)) \
        .when(c > F.lit(p_hi), F.lit(p_hi)).otherwise(c)
    return df.withColumn(out_col, capped.cast("double")), p_lo, p_hi


def describe_stage(df: DataFrame, col: str, stage: str) -> DataFrame:
    """Exact minimum and maximum and approximate median of one column, labelled by stage."""
    return df.agg(F.lit(stage).alias("stage"), F.min(col).cast("double").alias("min_value"),
                  F.percentile_approx(col, 0.5, 10000).cast("double").alias("median_value"),
                  F.max(col).cast("double").alias("max_value"))


def rule_flag(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Rows breaking a rule: a NULL predicate counts as not flagged but stays in the total."""
    total = F.count(F.lit(1))
    flagged = F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(F.lit(name).alias("flag_name"), total.alias("total_rows"), flagged.cast("bigint").alias("flagged_count"),
                  pct(flagged, total).alias("pct_of_rows"))


def label_checks(df: DataFrame, label: str) -> DataFrame:
    """Total rows, NULL labels and each class, as ``check_name, val`` rows, from one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(F.col(label).isNull()).alias("null_labels"),
                 F.count_if(F.col(label) == 0).alias("class_0"), F.count_if(F.col(label) == 1).alias("class_1"))
    return agg.unpivot([], ["rows_total", "null_labels", "class_0", "class_1"], "check_name", "val") \
        .select("check_name", F.col("val").cast("bigint").alias("val"))


def label_diversity(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (NULL its own group) and whether both boolean classes occur."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    flags = df.agg(F.count_if(F.col(label) == F.lit(True)).alias("t"), F.count_if(F.col(label) == F.lit(False)).alias("f")).first()
    both = bool(flags["t"] and flags["f"])
    return counts.withColumn("both_classes", F.lit(both))


def completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL count per column and the total row count, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count(F.col(c)).alias(f"{c.lower()}_not_null") for c in cols])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: its place and type, the table's rows, filled rows and distinct values, from one aggregation."""
    names = {"bigint": "long"}
    columns = [F.struct(
        F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(place).cast("long").alias("position"),
        F.lit(names.get(kind, kind)).alias("data_type"), F.col("rows").alias("row_count"), F.col(f"filled_{place}").alias("filled_count"),
        F.col(f"distinct_{place}").alias("distinct_count")) for place, (name, kind) in enumerate(df.dtypes, 1)]
    counts = [count for place, name in enumerate(df.columns, 1) for count in (
        F.count(F.col(f"`{name}`")).alias(f"filled_{place}"), F.count_distinct(F.col(f"`{name}`")).alias(f"distinct_{place}"))]
    return df.agg(F.count("*").alias("rows"), *counts).select(F.inline(F.array(*columns)))
