"""Price ticks and one-minute bars: curation, checks, features, candles and batch/stream joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import minutes_between, ntz_as_utc, utc_date, utc_hour_start
from tessera.operators.series import latest_before, row_sequence, with_halo

BAR_PRICES = ["Open", "High", "Low", "Close"]
TICK_FEATURES = ["streaming_change_24h", "streaming_volume_24h", "batch_latest_close", "batch_latest_volume",
                 "batch_latest_open", "batch_latest_high", "batch_latest_low", "minutes_since_batch"]


def micros(c: str):
    return F.unix_micros(F.col(c))


def curate_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, minute): UTC time, zero or NULL volume dropped, the best repeat kept.

    The best repeat has the largest Volume, then Close (NULL lowest), Open, High, Low: a grouped
    ``max`` over a struct, combined map-side.
    """
    b = bars.filter(F.col("Volume") > 0).withColumn("bar_time", ntz_as_utc("datetime"))
    best = b.groupBy("symbol", "bar_time").agg(F.max(F.struct("Volume", "Close", "Open", "High", "Low")).alias("_b"))
    return best.select("symbol", "bar_time", utc_date("bar_time").alias("bar_date"),
                       F.col("_b.Open").alias("open"), F.col("_b.High").alias("high"), F.col("_b.Low").alias("low"),
                       F.col("_b.Close").alias("close"), F.col("_b.Volume").alias("volume"))


def series_checks(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, repeats, span, missing whole minutes, negative prices, NULL closes, zero volume."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.count_distinct("datetime").alias("_distinct"),
        F.min("datetime").alias("first_bar"), F.max("datetime").alias("last_bar"),
        F.count_distinct(F.date_trunc("minute", "datetime")).alias("_minutes"),
        F.count_if(F.greatest(*[F.col(c) < 0 for c in BAR_PRICES])).alias("negative_price_rows"),
        F.count_if(F.col("Close").isNull()).alias("null_close_rows"),
        F.count_if(F.col("Volume") == 0).alias("zero_volume_rows"))
    first, last = (F.floor(F.unix_micros(ntz_as_utc(end)) / F.lit(60_000_000)) for end in ("first_bar", "last_bar"))
    span = last - first + 1
    return agg.select("symbol", "bar_rows", (F.col("bar_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
                      "first_bar", "last_bar", (span - F.col("_minutes")).cast("bigint").alias("missing_minutes"),
                      F.col("negative_price_rows").cast("bigint"), F.col("null_close_rows").cast("bigint"),
                      F.col("zero_volume_rows").cast("bigint"))


def bar_features(curated: DataFrame, block: int = 8192) -> DataFrame:
    """Returns, lags 1 and 5, 5-bar means, volatility and next-minute labels per symbol series.

    Rows are numbered per symbol (by day buckets) and windowed in blocks of ``block`` rows with five
    rows of look-back and one of look-ahead copied in, so a dominant symbol spreads over many tasks.
    """
    seq = row_sequence(curated.select("symbol", "bar_time", "close", "volume"), "symbol",
                       [F.col("bar_time")], F.to_date(F.col("bar_time")))
    blocks = with_halo(seq, "symbol", lookback=5, lookahead=1, block=block)
    w = Window.partitionBy("symbol", "_block").orderBy("_seq")
    frame = w.rowsBetween(-4, 0)
    lag1 = F.lag("close", 1).over(w)
    step1 = blocks.select(
        "*", lag1.alias("lag_1_close"), F.lag("close", 5).over(w).alias("lag_5_close"),
        F.avg("close").over(frame).alias("ma_5_close"), F.avg("volume").over(frame).alias("ma_5_volume"),
        F.lead("close", 1).over(w).alias("next_close"))
    step1 = step1.withColumn("ret_1", F.when(F.col("lag_1_close") != 0, F.col("close") / F.col("lag_1_close") - 1))
    step2 = step1.withColumn("volatility_5", F.stddev_samp("ret_1").over(frame)).filter(~F.col("_halo"))
    up = F.when(F.col("next_close").isNull() | F.col("close").isNull(), F.lit(None)) \
        .when(F.col("next_close") > F.col("close"), 1).otherwise(0)
    return step2.select("symbol", "bar_time", "close", "ret_1", "lag_1_close", "lag_5_close", "ma_5_close",
                        "ma_5_volume", "volatility_5", "next_close", up.cast("bigint").alias("up_next_min"))


def with_held_out_tail(rows: DataFrame, parts: int = 5) -> DataFrame:
    """Add ``held_out``: per symbol, true for exactly the last ``floor(rows / parts)`` rows in time."""
    numbered = row_sequence(rows, "symbol", [F.col("bar_time")], F.to_date(F.col("bar_time")))
    counts = rows.groupBy("symbol").agg(F.count("*").alias("_n"))
    return numbered.join(counts, "symbol").withColumn(
        "held_out", F.col("_seq") >= F.col("_n") - F.floor(F.col("_n") / parts)).drop("_seq", "_n")


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a price, exact repeats counted once."""
    return ticks.filter(F.col("price_usd").isNotNull()).distinct()


def ohlc_candles(ticks: DataFrame) -> DataFrame:
    """Hourly UTC candles per asset: open/close from the earliest/latest tick (ties: lowest/highest)."""
    t = priced_ticks(ticks)
    return (t.groupBy("asset", utc_hour_start("ingestion_time").alias("window_start"))
            .agg(F.min(F.struct("ingestion_time", "price_usd")).alias("_o"), F.max("price_usd").alias("high"),
                 F.min("price_usd").alias("low"), F.max(F.struct("ingestion_time", "price_usd")).alias("_c"),
                 F.count(F.lit(1)).alias("tick_count"))
            .select("asset", "window_start", F.col("_o.price_usd").alias("open"), "high", "low",
                    F.col("_c.price_usd").alias("close"), "tick_count"))


def price_changes(ticks: DataFrame, minutes=(1, 5, 60)) -> DataFrame:
    """Per priced tick: price minus the latest priced tick at least d minutes earlier, for each d."""
    t = priced_ticks(ticks).select("asset", "ingestion_time", "price_usd").distinct() \
        .withColumn("_t", micros("ingestion_time"))
    data = t.select("asset", "_t", F.col("price_usd").alias("p"))
    queries = None
    for d in minutes:
        q = t.select("asset", (F.col("_t") - F.lit(d * 60_000_000)).alias("_t"),
                     F.col("_t").alias("_tick_t"), "ingestion_time", "price_usd", F.lit(d).alias("_d"))
        queries = q if queries is None else queries.unionByName(q)
    found = latest_before(data, queries, "asset", "_t", ["p"])
    out = found.groupBy("asset", "ingestion_time", "price_usd").agg(
        *[F.max(F.when(F.col("_d") == d, F.col("price_usd") - F.col("_asof.p"))).alias(f"change_{d}m") for d in minutes])
    return out


TICK_VALUES = ["price_usd", "change_percent_24h", "volume_usd_24h"]


def tick_days(ticks: DataFrame) -> DataFrame:
    """Per asset and UTC date: the newest priced tick, and whether a failed poll comes before any priced one."""
    priced = F.col("price_usd").isNotNull()
    return ticks.groupBy("asset", utc_date("ingestion_time").alias("ingestion_date")).agg(
        F.max(F.when(priced, F.struct("ingestion_time", *TICK_VALUES))).alias("last_priced"),
        F.coalesce(F.min(F.when(~priced, F.col("ingestion_time"))) <= F.min(F.when(priced, F.col("ingestion_time"))),
                   ~F.bool_or(priced)).alias("begins_failed"))


def dates_filled_from(days: DataFrame, changed: list[dt.date]) -> DataFrame:
    """Dates whose first failed polls take their values from a tick of a ``changed`` date."""
    before = Window.partitionBy("asset").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("last_priced").isNotNull(), F.col("ingestion_date")), ignorenulls=True).over(before)
    return days.withColumn("source", source).where(F.col("begins_failed") & F.col("source").isin(changed)).select("ingestion_date").distinct()


def fill_failed_polls(ticks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Failed polls (NULL price) take price, change and volume from the asset's latest priced tick
    strictly earlier in time, whatever the arrival order; ``filled`` marks them.

    When ``ticks`` holds only some dates, ``days`` (from ``tick_days``) has the last priced ticks of the others."""
    t = ticks.withColumn("_t", micros("ingestion_time"))
    priced = t.filter(F.col("price_usd").isNotNull()).select(
        "asset", "_t", F.col("price_usd").alias("p"), F.col("change_percent_24h").alias("c"),
        F.col("volume_usd_24h").alias("v"))
    if days is not None:
        last = days.where(F.col("last_priced").isNotNull()).select("asset", "last_priced.*")
        priced = priced.unionByName(last.select("asset", micros("ingestion_time").alias("_t"),
                                                *[F.col(c).alias(short) for c, short in zip(TICK_VALUES, "pcv")]))
    failed = t.filter(F.col("price_usd").isNull()).select("asset", "_t", "ingestion_time")
    found = latest_before(priced, failed, "asset", "_t", ["p", "c", "v"], strict=True)
    filled = found.select("ingestion_time", "asset", F.col("_asof.p").alias("price_usd"),
                          F.col("_asof.c").alias("change_percent_24h"), F.col("_asof.v").alias("volume_usd_24h"),
                          F.lit(True).alias("filled"))
    kept = ticks.filter(F.col("price_usd").isNotNull()).select(
        "ingestion_time", "asset", "price_usd", "change_percent_24h", "volume_usd_24h", F.lit(False).alias("filled"))
    out = kept.unionByName(filled)
    return out.select("ingestion_time", utc_date("ingestion_time").alias("ingestion_date"), "asset", "price_usd",
                      "change_percent_24h", "volume_usd_24h", "filled")


def latest_bar(bars: DataFrame, require_close: bool) -> DataFrame:
    """The newest bar per symbol (time read as UTC); ties by largest Close (NULL lowest), then Volume."""
    b = bars.filter(F.col("Close").isNotNull()) if require_close else bars
    b = b.withColumn("_time", ntz_as_utc("datetime"))
    return b.groupBy("symbol").agg(F.max(F.struct("_time", "Close", "Volume", "Open", "High", "Low")).alias("_b")) \
        .select("symbol", "_b.*")


def tick_bar_features(ticks: DataFrame, bars: DataFrame, as_of: dt.datetime, days: int = 7,
                      carry: list[str] | tuple = ()) -> DataFrame:
    """Priced ticks of the last ``days`` before ``as_of`` with their asset's newest complete bar.

    Every tick of an asset gets the same bar; NULL values become 0. The bar table has one row per
    symbol and is joined on the asset name (Catalyst broadcasts it when it is small). ``carry`` names
    raw tick columns to keep beside the features.
    """
    t = ticks.filter(F.col("price_usd").isNotNull() & (F.col("ingestion_time") >= F.lit(as_of - dt.timedelta(days=days))))
    bar = latest_bar(bars, require_close=True)
    j = t.join(bar, t["asset"] == bar["symbol"])
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return j.select("ingestion_time", "asset", "price_usd",
                    z("change_percent_24h").alias("streaming_change_24h"), z("volume_usd_24h").alias("streaming_volume_24h"),
                    z("Close").alias("batch_latest_close"), z("Volume").alias("batch_latest_volume"),
                    z("Open").alias("batch_latest_open"), z("High").alias("batch_latest_high"),
                    z("Low").alias("batch_latest_low"), minutes_between("_time", "ingestion_time").alias("minutes_since_batch"),
                    *[t[c] for c in carry])


def latest_per(df: DataFrame, key: str, order: list, n: int = 1) -> DataFrame:
    """The first ``n`` rows per key under ``order``; the group limit runs before the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def latest_live_price(ticks: DataFrame) -> DataFrame:
    """Newest tick per asset, even a failed poll; ties by largest price, NULL last."""
    return ticks.groupBy("asset").agg(F.max(F.struct("ingestion_time", "price_usd")).alias("_l")) \
        .select("asset", "_l.ingestion_time", "_l.price_usd")


def realtime_vs_batch(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    bar = latest_bar(bars, require_close=False).select("symbol", F.col("Close").alias("last_batch_close"))
    return ticks.join(bar, ticks["asset"] == bar["symbol"], "left").select(
        "ingestion_time", "asset", "price_usd", "last_batch_close")


def market_kpis(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Hourly market KPIs per asset from deduplicated priced ticks.

    ``price_deviation``: sample standard deviation of price within the hour; ``volume_trend``: change
    of the reported 24h volume from the hour's first to its last tick; ``direction_hit_rate``: share
    of ticks whose one-minute price change points the same way as the hour's open-to-close move;
    ``batch_gap_pct``: close versus the asset's newest batch bar close, in percent.
    """
    t = priced_ticks(ticks)
    changes = price_changes(t, minutes=(1,))
    hour = utc_hour_start("ingestion_time").alias("window_start")
    candles = ohlc_candles(t)
    per_hour = t.groupBy("asset", hour).agg(
        F.stddev_samp("price_usd").alias("price_deviation"),
        F.min(F.struct("ingestion_time", "volume_usd_24h")).alias("_v0"),
        F.max(F.struct("ingestion_time", "volume_usd_24h")).alias("_v1"))
    moves = changes.withColumn("window_start", utc_hour_start("ingestion_time")).join(
        candles.select("asset", "window_start", "open", "close"), ["asset", "window_start"])
    direction = F.signum(F.col("close") - F.col("open"))
    hits = moves.filter(F.col("change_1m").isNotNull() & (F.col("change_1m") != 0)).groupBy("asset", "window_start").agg(
        F.avg((F.signum("change_1m") == direction).cast("double")).alias("direction_hit_rate"))
    bar = latest_bar(bars, require_close=True).select("symbol", F.col("Close").alias("_batch_close"))
    out = (candles.join(per_hour, ["asset", "window_start"]).join(hits, ["asset", "window_start"], "left")
           .join(bar, F.col("asset") == F.col("symbol"), "left"))
    return out.select("asset", "window_start", "tick_count", "open", "close", "price_deviation",
                      (F.col("_v1.volume_usd_24h") - F.col("_v0.volume_usd_24h")).alias("volume_trend"),
                      "direction_hit_rate",
                      F.try_divide((F.col("close") - F.col("_batch_close")) * 100, F.col("_batch_close")).alias("batch_gap_pct"))
