"""Stream ingest restarts: new files only, nothing lost, nothing twice, bad messages quarantined."""

import datetime as dt
import json
import os

from tessera.sources.store import Workspace
from tessera.streaming.runner import read_batches, write_batch
from tessera.streaming.telemetry import count_traffic, ingest_messages

T0 = dt.datetime(2024, 3, 1, 12, 0)


def _messages(spark, start, count, bad_every=0):
    # Made-up aircraft state messages for the test; every bad_every-th one is deliberately broken.
    rows = []
    for i in range(start, start + count):
        if bad_every and i % bad_every == 0:
            data = '{"icao24": "x%d", "velocity": "fast"}' % i
        else:
            data = '{"icao24": "x%d", "velocity": %d.5, "squawk": "1200"}' % (i, i)
        rows.append((str(i), T0 + dt.timedelta(seconds=i), data))
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, data string")


def test_ingest_resumes_with_only_new_files(spark, scratch_dir):
    data_dir = os.path.join(scratch_dir, "data")
    table = os.path.join(data_dir, "state_messages.parquet")
    _messages(spark, 0, 30, bad_every=7).repartition(3).write.parquet(table)
    good, bad = ingest_messages(Workspace(spark, data_dir, scratch_dir), files_per_batch=1)
    assert good.count() == 25 and bad.count() == 5
    again, _ = ingest_messages(Workspace(spark, data_dir, scratch_dir), files_per_batch=1)
    assert again.count() == 25
    _messages(spark, 30, 10).coalesce(1).write.mode("append").parquet(table)
    good, bad = ingest_messages(Workspace(spark, data_dir, scratch_dir))
    ids = [r.message_id for r in good.collect()]
    assert len(ids) == len(set(ids)) == 35 and bad.count() == 5
    assert sorted(r.message_id for r in bad.collect()) == ["0", "14", "21", "28", "7"]
    database = Workspace(spark, data_dir, scratch_dir).database
    assert spark.sql(f"SELECT * FROM {database}.realtime_flight_data").count() == 35
    assert spark.sql(f"SELECT * FROM {database}.quarantined_messages").count() == 5


def test_single_file_table_streams(spark, scratch_dir):
    data_dir = os.path.join(scratch_dir, "flat")
    os.makedirs(data_dir)
    pdf = _messages(spark, 0, 6).toPandas()
    pdf.to_parquet(os.path.join(data_dir, "state_messages.parquet"), coerce_timestamps="us")
    good, bad = ingest_messages(Workspace(spark, data_dir, scratch_dir))
    assert good.count() == 6 and bad.count() == 0


def test_replayed_batch_replaces_its_first_attempt(spark, scratch_dir):
    path = os.path.join(scratch_dir, "batches")
    df = spark.createDataFrame([(1,), (2,)], "v long")
    write_batch(df, 0, path)
    write_batch(df, 1, path)
    write_batch(df, 1, path)
    assert sorted(r.v for r in read_batches(spark, path, "v long").collect()) == [1, 1, 2, 2]


def test_traffic_counts_survive_late_and_repeated_messages(spark, scratch_dir):
    # Made-up messages: (id, aircraft, country, minute, velocity).
    def messages(rows):
        data = [(str(i), T0, json.dumps({"icao24": who, "origin_country": country, "on_ground": False, "velocity": velocity,
                                         "sensor_timestamp": (T0 + dt.timedelta(minutes=minute)).isoformat() + "Z"}))
                for i, who, country, minute, velocity in rows]
        return spark.createDataFrame(data, "message_id string, publish_time timestamp, data string").coalesce(1)

    data_dir = os.path.join(scratch_dir, "data")
    table = os.path.join(data_dir, "state_messages.parquet")
    messages([(1, "a", "X", 0, 10.0), (2, "a", "X", 14, 20.0), (3, "b", None, 15, None)]).write.parquet(table)
    messages([(2, "a", "X", 14, 20.0), (4, "c", "X", 3000, 5.0)]).write.mode("append").parquet(table)
    count_traffic(Workspace(spark, data_dir, scratch_dir), files_per_batch=1)
    messages([(5, "d", "X", 1, 60.0), (1, "a", "X", 0, 10.0)]).write.mode("append").parquet(table)
    for _ in range(2):
        counts = count_traffic(Workspace(spark, data_dir, scratch_dir), files_per_batch=1)
        found = {(row["origin_country"], row["aircraft"], row["messages"], row["mean_velocity"]) for row in counts.collect()}
        assert found == {("X", 2, 3, 30.0), (None, 1, 1, None), ("X", 1, 1, 5.0)} and counts.count() == 3
