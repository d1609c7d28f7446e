"""Edge cases of the operators on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import clean_column_names
from tessera.operators import airline, market, quality, sales
from tessera.sources import telemetry

D = dt.date


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id string, age double, gender string, country string, "
                                       "subscription_plan string, monthly_spend double, household_size double, "
                                       "primary_device string, is_active boolean")


def _history(spark, rows):
    return spark.createDataFrame(rows, "user_id string, movie_id string, watch_date date, device_type string, "
                                       "progress_percentage double, watch_duration_minutes double, user_rating double")


def test_dedup_keeps_most_complete_session(spark):
    hist = _history(spark, [("u", "m", D(2024, 1, 1), "TV", 50.0, 90.0, None),
                            ("u", "m", D(2024, 1, 1), "TV", 80.0, 10.0, None),
                            ("u", "m", D(2024, 1, 1), "TV", 80.0, 20.0, None),
                            ("u", "m", D(2024, 1, 1), "TV", None, 99.0, 5.0),
                            (None, "m", None, None, 1.0, 1.0, None),
                            (None, "m", None, None, 2.0, 1.0, None)])
    out = quality.dedup_keep_best(hist, quality.SESSION_KEY, ["progress_percentage", "watch_duration_minutes",
                                                              "user_rating"]).collect()
    by_user = {r.user_id: r for r in out}
    assert len(out) == 2
    assert (by_user["u"].progress_percentage, by_user["u"].watch_duration_minutes) == (80.0, 20.0)
    assert by_user[None].progress_percentage == 2.0


def test_winsorize_keeps_null_and_row_count(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)] + [(None,)], "m double")
    out, lo, hi = quality.winsorize(df, "m", "c")
    rows = out.collect()
    assert len(rows) == 101
    assert [r.c for r in rows if r.m is None] == [None]
    assert min(r.c for r in rows if r.c is not None) == lo and max(r.c for r in rows if r.c is not None) == hi


def test_rule_flag_counts_nulls_in_total(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (100.0,), (101.0,), (None,)], "age double")
    r = quality.rule_flag(df, "f", (F.col("age") < 10) | (F.col("age") > 100)).collect()[0]
    assert (r.total_rows, r.flagged_count, r.pct_of_rows) == (5, 2, 40.0)


def test_ranks_keep_ties_and_best_picks_one(spark):
    df = spark.createDataFrame([("W", "a", 10.0), ("W", "b", 10.0), ("W", "c", 5.0)], "region string, item string, sales double")
    top = sales.top_n_per_group(df, "region", "item", 1).collect()
    assert sorted(r.item for r in top) == ["a", "b"] and all(r.sales_rank == 1 for r in top)
    best = sales.best_per_group(df, "region", "item").collect()
    assert [r.item for r in best] == ["a"]


def test_yoy_growth_guards_zero_and_missing(spark):
    df = spark.createDataFrame([(D(2014, 1, 1), 0.0), (D(2015, 1, 1), 10.0), (D(2016, 1, 1), 15.0)],
                               "order_date date, sales double")
    rows = sales.yoy_growth(df, F.lit(True)).collect()
    assert [r.yoy_pct for r in rows] == [None, None, 50.0]


def test_daily_trend_needs_seven_dates(spark):
    df = spark.createDataFrame([(D(2024, 1, d), float(d)) for d in range(1, 9)], "date date, arr_delay_min double")
    rows = airline.daily_delay_trend(df).collect()
    assert [r.rolling_avg_delay for r in rows[:6]] == [None] * 6
    assert rows[6].rolling_avg_delay == 4.0 and rows[7].rolling_avg_delay == 5.0


def test_clean_flights_label(spark):
    df = spark.createDataFrame([("f", 1, 2024, 1, 31, 1, "AA", "X", "Y", 0.0, 15.0, 0.0, 0.0, 1.0),
                                ("f", 2, 2024, 2, 30, 1, "AA", "X", "Y", 0.0, 16.0, 0.0, 0.0, 1.0),
                                ("f", 3, 2024, 1, 1, None, "AA", "X", "Y", 0.0, None, 0.0, 0.0, 1.0),
                                ("f", 4, 2024, 1, 1, 1, "AA", "X", "Y", 0.0, 99.0, 1.0, 0.0, 1.0),
                                ("f", 5, 2024, 1, 1, 1, "AA", "X", "Y", 0.0, 99.0, None, 0.0, 1.0)],
                               "file_name string, line_number long, Year long, Month long, DayofMonth long, DayOfWeek long, "
                               "IATA_CODE_Reporting_Airline string, Origin string, Dest string, DepDelay double, "
                               "ArrDelay double, Cancelled double, Diverted double, Distance double")
    rows = {r.line_number: r for r in airline.clean_flights(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [rows[i].is_arrival_delayed for i in (1, 2, 3)] == [False, True, False]
    assert rows[1].FL_DATE == D(2024, 1, 31) and rows[2].FL_DATE is None
    assert rows[3].DAY_OF_WEEK is None and rows[1].DAY_OF_WEEK == "1"


def test_decode_null_states_and_short_arrays(spark):
    # Made-up position payloads for the test.
    polls = spark.createDataFrame([
        (1, 100, '{"time": 100, "states": null}'),
        (2, 200, '{"time": 200, "states": [["abc", " CS1  ", "X", 1, 2, 3.5, 4.5, 100, false, "231.5", 10, 1, [1,2], 120, "7000", false, 0],'
                  ' ["def", null, "Y", 1, 2, 3, 4, 100, true, null, 10, 1, null, null]]}'),
        (3, 300, '{"time": 300}'),
    ], "poll_id long, query_time long, payload string")
    states = telemetry.decode_state_vectors(polls)
    rows = {(r.poll_id, r.state_index): r for r in states.collect()}
    assert sorted(rows) == [(2, 0), (2, 1)]
    assert rows[(2, 0)].s9 == "231.5" and rows[(2, 0)].s12 == "[1,2]" and rows[(2, 0)].slot_count == 17
    assert rows[(2, 1)].s14 is None and rows[(2, 1)].slot_count == 14
    msgs = {r.state_index: r for r in telemetry.state_messages(states).collect()}
    assert list(msgs) == [0]
    assert msgs[0].velocity == 231.5 and msgs[0].callsign == "CS1" and msgs[0].squawk == "7000"
    norm = {r.state_index: r for r in telemetry.normalize_states(states).collect()}
    assert norm[0].squawk == 7000 and norm[1].spi is None and norm[0].time_bq == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_bounding_box_rejects_impossible_coordinates(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "latitude double, longitude double")
    with pytest.raises(ValueError):
        telemetry.bounding_box_filter(df, lamin=-91)
    with pytest.raises(ValueError):
        telemetry.bounding_box_filter(df, lomax=181)


def test_bad_messages_are_flagged(spark):
    # Made-up stream messages for the test, some deliberately malformed.
    raw = spark.createDataFrame([
        ("1", '{"icao24": "a", "velocity": 10.5, "squawk": 7000, "sensor_timestamp": "2024-03-01T12:00:00+02:00"}'),
        ("2", '{"icao24": "a", "velocity": "10.5"}'),
        ("3", '{"icao24": "a", "veloc'),
        ("4", "not json"),
        ("5", '[{"icao24": "a"}]'),
        ("6", '{"icao24": "a", "on_ground": "true"}'),
        ("7", '{"icao24": "a", "squawk": "7000", "extra": 1}'),
    ], "message_id string, data string").withColumn("publish_time", F.current_timestamp())
    rows = {r.message_id: r for r in telemetry.parse_messages(raw).collect()}
    assert [k for k, r in sorted(rows.items()) if r._bad] == ["2", "3", "4", "5", "6"]
    assert rows["1"].squawk == "7000" and rows["1"].sensor_timestamp == dt.datetime(2024, 3, 1, 10, 0)
    assert rows["7"].squawk == "7000"


def test_latest_bar_with_null_close(spark):
    bars = spark.createDataFrame([("btc", dt.datetime(2024, 1, 1, 0, 1), 1.0, 2.0, 0.5, None, 5.0),
                                  ("btc", dt.datetime(2024, 1, 1, 0, 0), 1.0, 2.0, 0.5, 1.5, 5.0)],
                                 "symbol string, datetime timestamp_ntz, Open double, High double, Low double, "
                                 "Close double, Volume double")
    ticks = spark.createDataFrame([(dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc), "btc", 10.0, None, None)],
                                  "ingestion_time timestamp, asset string, price_usd double, change_percent_24h double, "
                                  "volume_usd_24h double")
    assert market.realtime_vs_batch(ticks, bars).collect()[0].last_batch_close is None
    feats = market.tick_bar_features(ticks, bars, dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)).collect()[0]
    assert feats.batch_latest_close == 1.5 and feats.streaming_change_24h == 0.0


def test_clean_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Sub-Category` long, `Ship Mode` long")
    assert clean_column_names(df).columns == ["sub_category", "ship_mode"]
    with pytest.raises(ValueError):
        clean_column_names(spark.createDataFrame([(1, 2)], "`A b` long, `a-b` long"))


def test_histogram_counts_and_density(spark):
    import math
    values = [float(v) for v in [-3, -1, 0, 0, 1, 2, 2, 2, 5, 9, 12, 20]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = airline.histogram(df, "x", bins=5).collect()
    lo, hi = min(values), max(values)
    width = (hi - lo) / 5
    expected = [sum(1 for v in values if min(int((v - lo) // width), 4) == b) for b in range(5)]
    assert [r.flight_count for r in rows] == expected == [5, 4, 1, 1, 1]
    n, mean = len(values), sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = 1.06 * sd * n ** -0.2
    for r in rows:
        c = (r.bin_start + r.bin_end) / 2
        exact = sum(math.exp(-0.5 * ((c - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert abs(r.density - exact) / exact < 0.01


def test_histogram_density_with_a_bandwidth_narrower_than_the_default_grid(spark):
    import numpy as np
    # a tight cluster of 100k values and two far outliers: four cells per bandwidth need ~17k cells
    df = spark.range(100_000).select(((F.col("id") % 50) / 1000.0).alias("x")).union(
        spark.createDataFrame([(-500.0,), (500.0,)], "x double"))
    values = np.concatenate([(np.arange(100_000) % 50) / 1000.0, [-500.0, 500.0]])
    rows = airline.histogram(df, "x", bins=50).collect()
    assert [r.flight_count for r in rows] == [1] + [0] * 24 + [100_000] + [0] * 23 + [1]
    n, sd = len(values), values.std(ddof=1)
    h = 1.06 * sd * n ** -0.2
    assert 4 * 1000.0 / h > 4096
    for r in rows:
        c = (r.bin_start + r.bin_end) / 2
        exact = np.exp(-0.5 * ((c - values) / h) ** 2).sum() / (n * h * np.sqrt(2 * np.pi))
        if exact > 1e-300:
            assert abs(r.density - exact) / exact < 0.01
