"""Round trips through the sinks: what is written reads back the same."""

import os

from pyspark.sql import functions as F

from tessera.plans import airline
from tessera.sources import telemetry as tm
from tessera.sources.store import Workspace
from tessera.sources.tables import scan


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_published_messages_parse_back_to_the_same_states(spark, sf0001):
    msgs = tm.state_messages(tm.decode_state_vectors(scan(spark, sf0001, "state_polls")))
    raw = msgs.select(F.concat_ws("-", "poll_id", "state_index").alias("message_id"),
                      F.current_timestamp().alias("publish_time"), tm.message_json(msgs).alias("data"))
    parsed = tm.parse_messages(raw)
    assert parsed.filter("_bad").count() == 0
    fields = [n for n, _ in tm.REALTIME_FIELDS]
    back = parsed.select(*fields)
    sent = msgs.select(*fields)
    assert back.count() == sent.count() > 0
    assert back.exceptAll(sent).count() == 0 and sent.exceptAll(back).count() == 0


def test_stored_tables_and_csv_exports_read_back(spark, sf0001, scratch_dir):
    ws = Workspace(spark, sf0001, root=scratch_dir)
    df = scan(spark, sf0001, "flight_ops").select("date", "carrier", "passengers", "distance_miles")
    assert _bag(ws.save(df, "roundtrip_plain")) == _bag(df)
    assert _bag(ws.save(df, "roundtrip_parts", partition_by=["carrier"]).select(*df.columns)) == _bag(df)
    kpis = airline.airline_kpis(spark, sf0001)
    exported = spark.read.schema(kpis.schema).option("header", True).csv(Workspace(spark, sf0001).export_path("airline_kpis"))
    assert _bag(exported) == _bag(kpis)
