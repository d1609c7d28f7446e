"""Airline dashboard tables and flight cleaning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def airline_kpis(df: DataFrame) -> DataFrame:
    """Per-flight on-time flag, load factor, yield, available seat miles, CASM and month label.

    Cancelled flights stay in: on-time is judged on the arrival delay alone.
    """
    asm = F.col("seats") * F.col("distance_miles")
    pax_miles = F.greatest(F.col("passengers") * F.col("distance_miles"), F.lit(1))
    return df.select(
        "*",
        F.when(F.col("arr_delay_min") <= 15, 1).otherwise(0).cast("bigint").alias("on_time"),
        F.bround(F.try_divide(F.col("passengers").cast("double"), F.col("seats")), 3).alias("load_factor"),
        F.bround(F.col("revenue_usd") / pax_miles, 4).alias("yield_usd_per_pax_mile"),
        asm.cast("bigint").alias("asm"),
        F.bround(F.try_divide(F.col("cost_usd"), asm), 4).alias("casm"),
        F.date_format("date", "yyyy-MM").alias("month"),
    )


def on_time_rate(kpis: DataFrame, by: str = "carrier") -> DataFrame:
    return kpis.groupBy(by).agg((F.avg("on_time") * 100).alias("on_time_pct")).orderBy(F.desc("on_time_pct"))


def daily_delay_trend(df: DataFrame, col: str = "arr_delay_min", window: int = 7) -> DataFrame:
    """Daily mean delay and its mean over this and the previous ``window - 1`` dates present.

    NULL until the frame holds ``window`` dates. The window runs over one row per date.
    """
    daily = df.groupBy("date").agg(F.avg(col).alias(col))
    w = Window.orderBy("date").rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(w) == window
    return daily.withColumn("rolling_avg_delay", F.when(full, F.avg(col).over(w))).orderBy("date")


def histogram(df: DataFrame, col: str, bins: int = 50, grid: int = 4096) -> DataFrame:
    """Equal-width bin counts of ``col`` and a Gaussian kernel density at each bin centre.

    Counts are exact. The density uses Scott's bandwidth (1.06 * sd * n^-1/5) and sums the kernel
    over the values pre-aggregated onto equal cells of the range (each cell at its mean), so the work is
    ``cells x bins`` no matter how many rows there are; each cell fans out to the bins with an
    ``explode`` rather than a join. There are at least ``grid`` cells and at least four per bandwidth:
    the bandwidth shrinks as the row count grows, and a cell much wider than the kernel would blur it.
    """
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    s = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"),
              F.stddev_samp("x").alias("sd")).first()
    spark = df.sparkSession
    schema = "bin bigint, bin_start double, bin_end double, flight_count bigint, density double"
    if not s["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n, sd = s["lo"], s["hi"], s["n"], s["sd"] or 0.0
    width = (hi - lo) / bins if hi > lo else 1.0
    if hi > lo:
        b = F.least(F.floor(F.lit(float(bins)) * (F.col("x") - F.lit(lo)) / F.lit(hi - lo)) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    b = b.cast("bigint")
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("flight_count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").alias("bin"), (F.lit(lo) + (F.col("id") - 1) * width).alias("bin_start"),
        (F.lit(lo) + F.col("id") * width).alias("bin_end"))
    h = 1.06 * sd * n ** (-0.2)
    if h > 0:
        cells_n = max(grid, math.ceil(4 * (hi - lo) / h))
        cell_w = (hi - lo) / cells_n
        cell = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(cell_w)), F.lit(cells_n - 1))
        cells = x.groupBy(cell.alias("c")).agg(F.count(F.lit(1)).alias("w"), F.avg("x").alias("m"))
        centre = F.lit(lo) + (F.col("bin") - F.lit(0.5)) * F.lit(width)
        z = (centre - F.col("m")) / F.lit(h)
        kernel_sum = F.sum(F.col("w") * F.exp(-0.5 * z * z))
        dens = (cells.select("w", "m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
                .withColumn("bin", F.col("bin").cast("bigint")).groupBy("bin")
                .agg((kernel_sum / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density")))
    else:
        dens = edges.select("bin", F.lit(None).cast("double").alias("density"))
    return (edges.join(counts, "bin", "left").join(dens, "bin", "left")
            .select("bin", "bin_start", "bin_end", F.coalesce("flight_count", F.lit(0)).cast("bigint").alias("flight_count"),
                    "density").orderBy("bin"))


def share_in_range(df: DataFrame, col: str, lo: float = -5, hi: float = 15) -> DataFrame:
    inside = F.count_if(F.col(col).between(lo, hi))
    total = F.count(F.lit(1))
    return df.agg(inside.cast("bigint").alias("flights_in_range"), total.alias("total_flights"),
                  (inside * 100.0 / total).alias("percent_in_range"))


def top_routes(kpis: DataFrame, k: int = 15) -> DataFrame:
    route = F.concat(F.col("origin"), F.lit(" - "), F.col("dest")).alias("route")
    return (kpis.groupBy(route).agg(F.avg("load_factor").alias("load_factor"))
            .orderBy(F.desc_nulls_last("load_factor"), F.asc("route")).limit(k))


def cost_vs_revenue(kpis: DataFrame) -> DataFrame:
    """Revenue, cost and CASM points plus the shared range of the break-even line (two scalars)."""
    r = kpis.agg(F.least(F.min("cost_usd"), F.min("revenue_usd")).alias("lo"),
                 F.greatest(F.max("cost_usd"), F.max("revenue_usd")).alias("hi")).first()
    return kpis.select("revenue_usd", "cost_usd", "casm", F.lit(r["lo"]).cast("double").alias("line_min"),
                       F.lit(r["hi"]).cast("double").alias("line_max"))


def kpi_cards(kpis: DataFrame, carriers: list[str] | None = None, months: list[str] | None = None) -> DataFrame:
    """Per carrier and month: flights, on-time percent, mean delay, cancellation percent, load factor."""
    src = kpis
    if carriers:
        src = src.filter(F.col("carrier").isin(carriers))
    if months:
        src = src.filter(F.col("month").isin(months))
    return src.groupBy("carrier", "month").agg(*_cards())


def kpi_cards_filtered(kpis: DataFrame) -> DataFrame:
    """The cards for every setting of the two filters, each one value or all, from one pass over the flights.

    ``all_carriers`` and ``all_months`` tell a filter set to all from a value that is NULL; both show NULL.
    """
    return kpis.cube("carrier", "month").agg(
        *_cards(), *[(F.grouping(name) == 1).alias(flag) for name, flag in (("carrier", "all_carriers"), ("month", "all_months"))])


def _cards() -> list[Column]:
    return [F.count(F.lit(1)).alias("flights"), (F.avg("on_time") * 100).alias("on_time_pct"),
            F.avg("arr_delay_min").alias("avg_arr_delay"), (F.avg("cancelled") * 100).alias("cancel_pct"),
            F.try_divide(F.sum(F.col("load_factor").cast("decimal(18,3)")).cast("double"), F.count("load_factor")).alias("load_factor")]


def clean_flights(typed: DataFrame) -> DataFrame:
    """Drop cancelled and diverted flights; flight date, weekday text and the arrival-delayed label."""
    fl_date = F.try_to_date(F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth"), "yyyy-MM-dd")
    return typed.filter((F.col("Cancelled") == 0) & (F.col("Diverted") == 0)).select(
        "file_name", "line_number",
        F.when(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("DayofMonth").isNotNull(), fl_date)
        .alias("FL_DATE"),
        F.col("IATA_CODE_Reporting_Airline").alias("CARRIER"), "Origin", "Dest", "DepDelay", "ArrDelay", "Distance",
        F.col("DayOfWeek").cast("string").alias("DAY_OF_WEEK"),
        F.coalesce(F.col("ArrDelay") > 15, F.lit(False)).alias("is_arrival_delayed"))

