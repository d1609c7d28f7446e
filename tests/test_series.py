"""The split-series helpers against brute-force answers, with buckets and blocks forced small."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.series import latest_before, row_sequence, with_halo


def _data(rng, keys, n):
    return [(rng.choice(keys), rng.randint(0, 60), float(rng.randint(0, 5))) for _ in range(n)]


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(1)
    data = _data(rng, ["a", "b", "hot"], 300) + [("hot", 10, 1.0)] * 5
    queries = [(rng.choice(["a", "b", "hot", "none"]), rng.randint(-5, 70), i) for i in range(200)]
    d = spark.createDataFrame(data, "k string, t long, v double")
    q = spark.createDataFrame(queries, "k string, t long, qid long")
    for strict in (False, True):
        got = {r.qid: (None if r._asof is None else (r._asof.t, r._asof.v))
               for r in latest_before(d, q, "k", "t", ["v"], strict=strict, bucket_micros=7).collect()}
        for k, t, qid in queries:
            cands = [(dt, v) for dk, dt, v in data if dk == k and (dt < t if strict else dt <= t)]
            assert got[qid] == (max(cands) if cands else None), (k, t, strict)


def test_latest_before_keeps_repeated_query_rows(spark):
    d = spark.createDataFrame([("a", 1, 1.0)], "k string, t long, v double")
    q = spark.createDataFrame([("a", 5, "x"), ("a", 5, "x")], "k string, t long, tag string")
    assert latest_before(d, q, "k", "t", ["v"], bucket_micros=2).count() == 2


def test_row_sequence_is_contiguous_per_key(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "hot"]), rng.randint(0, 100), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    out = row_sequence(df, "k", [F.col("t"), F.col("id")], F.floor(F.col("t") / 9)).collect()
    for key in ("a", "hot"):
        expected = sorted((t, i) for k, t, i in rows if k == key)
        got = sorted((r._seq, (r.t, r.id)) for r in out if r.k == key)
        assert [s for s, _ in got] == list(range(len(expected)))
        assert [v for _, v in got] == expected


def test_halo_blocks_give_the_same_lags_and_leads_as_one_window(spark):
    rng = random.Random(3)
    rows = [("hot", i, float(rng.randint(0, 9))) for i in range(100)] + [("a", i, float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, _seq long, v double")
    halo = with_halo(df, "k", lookback=5, lookahead=1, block=8)
    w = Window.partitionBy("k", "_block").orderBy("_seq")
    split = (halo.select("k", "_seq", "_halo", F.lag("v", 5).over(w).alias("lag5"), F.lead("v", 1).over(w).alias("lead1"),
                         F.avg("v").over(w.rowsBetween(-4, 0)).alias("ma5"))
             .filter(~F.col("_halo")).drop("_halo"))
    whole = Window.partitionBy("k").orderBy("_seq")
    ref = df.select("k", "_seq", F.lag("v", 5).over(whole).alias("lag5"), F.lead("v", 1).over(whole).alias("lead1"),
                    F.avg("v").over(whole.rowsBetween(-4, 0)).alias("ma5"))
    assert sorted(split.collect()) == sorted(ref.collect())
