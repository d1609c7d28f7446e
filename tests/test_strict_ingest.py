"""Strict parsing, complete streams and safe re-runs, on made-up and deliberately broken input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.market import series_checks
from tessera.plans import market
from tessera.plans.viewing import churn_panel_extended
from tessera.sources.store import Workspace
from tessera.sources.telemetry import decode_state_vectors, parse_messages
from tessera.streaming.runner import drain


def test_messages_with_misfitting_json_are_bad(spark):
    good = ['{"icao24": "a1", "velocity": 12.5, "squawk": "1200"}', ' {"icao24": null, "squawk": 1200} ', '{}',
            '{"squawk": 12.5}', '{"squawk": 1200.0}', '{"squawk": 12e30}']
    bad = [
        '{"icao24": "a1"} tail', '{"icao24": "a1"} {"icao24": "a2"}', '{"icao24": "a1"}, {}', "{'icao24': 'a1'}",
        '{"velocity": "NaN"}', '{"velocity": NaN}', '{"squawk": true}', '{"icao24": 5}', '{"icao24": {"a": 1}}',
        '{"sensor_timestamp": 17}', '{"icao24": "a', 'text', '["a"]', '', None,
    ]
    rows = [(str(i), dt.datetime(2024, 3, 1), data) for i, data in enumerate(good + bad)]
    raw = spark.createDataFrame(rows, "message_id string, publish_time timestamp, data string")
    found = {int(row.message_id): row._bad for row in parse_messages(raw).collect()}
    assert [i for i in range(len(rows)) if found[i]] == list(range(len(good), len(rows)))


def test_a_stream_that_runs_out_of_time_raises(spark, scratch_dir):
    spark.range(5).write.parquet(os.path.join(scratch_dir, "in"))
    rows = spark.readStream.schema("id long").parquet(os.path.join(scratch_dir, "in"))

    def start():
        return (rows.writeStream.format("parquet").option("path", os.path.join(scratch_dir, "out"))
                .option("checkpointLocation", os.path.join(scratch_dir, "state")).trigger(availableNow=True).start())

    with pytest.raises(TimeoutError):
        drain(start(), 0.001)
    drain(start())
    assert spark.read.parquet(os.path.join(scratch_dir, "out")).count() == 5


def test_missing_minutes_ignore_seconds(spark):
    bars = spark.createDataFrame(
        [("x", f"2024-01-01 00:0{minute}", 1.0) for minute in ("0:59", "1:10", "3:05")], "symbol string, at string, price double"
    ).select("symbol", F.col("at").cast("timestamp_ntz").alias("datetime"),
             *[F.col("price").alias(name) for name in ("Open", "High", "Low", "Close", "Volume")])
    assert series_checks(bars).first()["missing_minutes"] == 1


def test_extended_panel_is_stored_under_the_panel_name(spark, sf0001):
    columns = churn_panel_extended(spark, sf0001).columns
    assert Workspace(spark, sf0001).table("feat_churn_lite").columns == columns


def test_price_error_means_follow_the_errors(spark, sf0001):
    errors = market.price_prediction_errors(spark, sf0001).toPandas()
    for row in market.price_error_summary(spark, sf0001).collect():
        own = errors[errors["asset"] == row["asset"]]
        assert row["predictions"] == len(own)
        assert row["average_absolute_error"] == pytest.approx(own["prediction_error"].astype(float).mean())
        assert row["average_error_percentage"] == pytest.approx(own["error_percentage"].astype(float).mean())


def test_state_slots_keep_number_literals(spark):
    # Made-up poll: numbers in several notations, digits inside strings, an escaped quote and a nested array.
    payload = r'{"time": 12, "states": [["a1 2", 1.50, 1e3, 0.0004, 1234567890.5, -7, "say \"3\", 4", [12, 8.40, "5"], true, null]]}'
    row = decode_state_vectors(spark.createDataFrame([(1, 2, payload), (2, 2, '{"states": null}'), (3, 2, None)],
                                                     "poll_id long, query_time long, payload string")).collect()
    assert [[r[f"s{i}"] for i in range(11)] for r in row] == [
        ["a1 2", "1.50", "1e3", "0.0004", "1234567890.5", "-7", 'say "3", 4', '[12,8.40,"5"]', "true", None, None]
    ]
