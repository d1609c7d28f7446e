"""Ticks that land late, on made-up prices: only the dates they change are written again."""

import datetime as dt
import os
import random

from tessera.operators.market import fill_failed_polls
from tessera.plans.market import price_tick_ingest
from tessera.sources.store import Workspace

SCHEMA = "ingestion_time timestamp, asset string, price_usd double, change_percent_24h double, volume_usd_24h double"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def land(spark, folder, ticks):
    rows = [(time, asset, price, price and -price, price and 2 * price) for time, asset, price in ticks]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/price_ticks.parquet")


def files(spark, folder):
    root = Workspace(spark, folder).path("tables", "price_ticks_landed").replace("file:", "")
    return {day: sorted(os.listdir(f"{root}/{day}")) for day in os.listdir(root) if day.startswith("ingestion_date")}


def check(spark, folder):
    """Ingest; the table must equal a fill of all ticks. Returns the dates written anew."""
    before = files(spark, folder) if Workspace(spark, folder).exists("price_ticks_landed") else {}
    found = price_tick_ingest(spark, folder)
    whole = fill_failed_polls(spark.read.parquet(f"{folder}/price_ticks.parquet")).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    return {int(day[-2:]) for day, names in files(spark, folder).items() if before.get(day) != names}


def test_a_late_tick_rewrites_only_what_it_changes(spark, scratch_dir):
    land(spark, scratch_dir, [
        (at(1, 5), "a", 1.0), (at(2, 1), "a", None), (at(3, 1), "a", None), (at(3, 2), "a", 3.0), (at(4, 0), "a", None), (at(5, 3), "a", 5.0),
        (at(1, 5), "b", 7.0), (at(5, 1), "b", None), (at(6, 1), "b", 8.0), (at(6, 1), "b", 8.0),
    ])
    assert check(spark, scratch_dir) == {1, 2, 3, 4, 5, 6}
    assert check(spark, scratch_dir) == set()
    # The polls of the 2nd and 3rd that failed draw on it; the 4th has a newer
    # tick. The 5th begins with a failed poll of the other asset, whose newest tick lies on the same date as the late one.
    land(spark, scratch_dir, [(at(1, 9), "a", 1.5)])
    assert check(spark, scratch_dir) == {1, 2, 3, 5}
    land(spark, scratch_dir, [(at(3, 9), "a", 4.0), (at(7, 0), "c", None)])
    assert check(spark, scratch_dir) == {3, 4, 7}


def test_any_order_of_arrival_gives_the_same_table(spark, scratch_dir):
    pick = random.Random(3)
    ticks = [(at(1) + dt.timedelta(minutes=pick.randrange(9 * 1440)), pick.choice("ab"), pick.choice([None, None, pick.random()])) for _ in range(90)]
    for start in range(0, 90, 30):
        land(spark, scratch_dir, ticks[start:start + 30])
        check(spark, scratch_dir)
