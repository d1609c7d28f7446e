"""Retail sales analytics over cleaned order lines: top-k, ranks, growth and moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, col: str, where: Column) -> DataFrame:
    return df.filter(where).select(col).distinct().orderBy(col)


def count_by(df: DataFrame, dim: str, where: Column | None = None, name: str = "order_count") -> DataFrame:
    src = df.filter(where) if where is not None else df
    return src.groupBy(dim).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name))


def top_by_sum(df: DataFrame, key: str, measure: str, k: int = 10, name: str | None = None) -> DataFrame:
    """The ``k`` keys with the largest sum (a NULL sum ranks last), ties by key ascending."""
    name = name or f"total_{measure}"
    return (df.groupBy(key).agg(F.sum(measure).alias(name))
            .orderBy(F.desc_nulls_last(name), F.asc(key)).limit(k))


def filtered_average(df: DataFrame, col: str, where: Column, name: str) -> DataFrame:
    return df.filter(where).agg(F.avg(col).alias(name))


def unique_by(df: DataFrame, dim: str, key: str, name: str) -> DataFrame:
    return df.groupBy(dim).agg(F.count_distinct(key).alias(name)).orderBy(F.desc(name))


def product_sales(df: DataFrame, ids: Sequence[str] | None = None, prefix: str = "FUR-BO-") -> DataFrame:
    """Total sales per chosen product with its (smallest) name; default: ids starting with ``prefix``."""
    chosen = F.col("product_id").isin(list(ids)) if ids is not None else F.col("product_id").startswith(prefix)
    return (df.filter(chosen).groupBy("product_id")
            .agg(F.min("product_name").alias("product_name"), F.sum("sales").alias("total_sales"))
            .orderBy(F.desc("total_sales")))


def trailing_monthly_revenue(df: DataFrame, months: int = 12) -> DataFrame:
    """Revenue per month for the ``months`` months before the last month, which is left out."""
    last = df.agg(F.max("order_date").alias("m")).first()["m"]
    if last is None:
        return df.sparkSession.createDataFrame([], "year_month string, monthly_revenue double")
    anchor = F.trunc(F.lit(last), "month")
    window = (F.col("order_date") >= F.add_months(anchor, -months)) & (F.col("order_date") < anchor)
    return (df.filter(window).groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
            .agg(F.sum("sales").alias("monthly_revenue")).orderBy("year_month"))


def loss_makers(df: DataFrame, dim: str) -> DataFrame:
    return (df.groupBy(dim).agg(F.sum("profit").alias("total_profit"))
            .filter(F.col("total_profit") < 0).orderBy("total_profit"))


def top_n_per_group(df: DataFrame, group: str, item: str, n: int = 3) -> DataFrame:
    """Items ranked by total sales within each group; ties share a rank and all are kept."""
    totals = df.groupBy(group, item).agg(F.sum("sales").alias("total_sales"))
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("total_sales"))
    return (totals.withColumn("sales_rank", F.rank().over(w).cast("bigint"))
            .filter(F.col("sales_rank") <= n))


def best_per_group(df: DataFrame, group: str, item: str) -> DataFrame:
    """Exactly one item per group: the largest total sales, ties by item ascending.

    ``row_number() == 1`` lets Catalyst insert a per-partition group limit before the window's shuffle.
    """
    totals = df.groupBy(group, item).agg(F.sum("sales").alias("total_sales"))
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("total_sales"), F.asc(item))
    return (totals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(group, item, "total_sales"))


def year_pair_growth(df: DataFrame, dim: str, y0: int, y1: int, k: int = 5) -> DataFrame:
    """Sales in two years per ``dim`` (both present), their difference, the ``k`` largest rises."""
    yr = F.year("order_date")
    out = (df.filter(yr.isin(y0, y1)).groupBy(dim)
           .agg(F.sum(F.when(yr == y0, F.col("sales"))).alias(f"sales_{y0}"),
                F.sum(F.when(yr == y1, F.col("sales"))).alias(f"sales_{y1}"))
           .filter(F.col(f"sales_{y0}").isNotNull() & F.col(f"sales_{y1}").isNotNull())
           .withColumn("yoy_delta", F.col(f"sales_{y1}") - F.col(f"sales_{y0}")))
    return out.orderBy(F.desc("yoy_delta"), F.asc(dim)).limit(k)


def yoy_growth(df: DataFrame, where: Column) -> DataFrame:
    """Yearly revenue and percent growth over the previous year present (NULL if that is NULL or 0).

    The window runs over one row per year, so its single partition stays small.
    """
    yearly = df.filter(where).groupBy(F.year("order_date").cast("bigint").alias("year")).agg(
        F.sum("sales").alias("yearly_revenue"))
    w = Window.orderBy("year")
    prev = F.lag("yearly_revenue").over(w)
    return (yearly.withColumn("prev_revenue", prev)
            .withColumn("yoy_pct", F.when(F.col("prev_revenue") != 0,
                                          F.lit(100.0) * (F.col("yearly_revenue") - F.col("prev_revenue")) / F.col("prev_revenue")))
            .orderBy("year"))


def moving_average(df: DataFrame, where: Column, n: int = 3) -> DataFrame:
    """Monthly revenue and its ``n``-month moving average over months present (one row per month)."""
    monthly = df.filter(where).groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sales").alias("monthly_revenue"))
    w = Window.orderBy("month").rowsBetween(-(n - 1), 0)
    return monthly.withColumn(f"ma_{n}", F.avg("monthly_revenue").over(w)).orderBy("month")


def margin_by_quarter(df: DataFrame, dim: str, where: Column) -> DataFrame:
    return (df.filter(where).groupBy(dim, F.trunc("order_date", "quarter").alias("year_quarter"))
            .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
                 F.avg("discount").alias("avg_discount"), F.count(F.lit(1)).alias("row_count"))
            .select(dim, "year_quarter", "total_sales", "total_profit",
                    F.when(F.col("total_sales") != 0, F.col("total_profit") / F.col("total_sales")).alias("profit_margin"),
                    "avg_discount", "row_count"))
