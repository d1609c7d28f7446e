"""Model invariants on frames built here: exact least squares, planted signals, probabilities,
attributions that add up, and nearest-centroid assignment."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.models import metrics, train
from tessera.models.explain import linear_attributions


def test_one_feature_regression_is_least_squares(spark):
    rng = random.Random(4)
    rows = [(float(x), 3.0 * x + 2.0 + rng.gauss(0, 1)) for x in range(200)]
    df = spark.createDataFrame(rows, "x double, y double")
    _, _, _, meta = train.train_regressor(df, "y", ["x"], F.lit(False))
    slope, intercept = np.polyfit([r[0] for r in rows], [r[1] for r in rows], 1)
    assert meta["coefficients"][0] == pytest.approx(slope, rel=1e-6)
    assert meta["intercept"] == pytest.approx(intercept, rel=1e-6)


def test_constant_features_get_no_weight(spark):
    rows = [(float(x), 0.1 + 0.2, 1234.56789, 3.0 * x + 2.0) for x in range(200)]
    df = spark.createDataFrame(rows, "x double, a double, b double, y double")
    model, _, _, meta = train.train_regressor(df, "y", ["a", "x", "b"], F.lit(False))
    assert meta["coefficients"] == [0.0, pytest.approx(3.0), 0.0]
    other = spark.createDataFrame([(1.0, 9.0, -5.0)], "x double, a double, b double")
    assert model.transform(other).first()["prediction"] == pytest.approx(5.0)


def test_logistic_recovers_a_planted_signal_and_probabilities_sum_to_one(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        x = rng.uniform(-3, 3)
        rows.append((i, x, rng.choice(["a", "b", None]), int(x + rng.gauss(0, 0.5) > 0)))
    df = spark.createDataFrame(rows, "id long, x double, noise string, y long")
    model, m, scored, _ = train.train_classifier(df, "y", ["x", "noise"], train.hash_split(df, ["id"]))
    assert m["roc_auc"] > 0.9 and m["accuracy"] > 0.8
    sums = scored.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    unseen = spark.createDataFrame([(999, 1.0, "never seen", 1), (1000, None, None, 0)], "id long, x double, noise string, y long")
    probs = [r["__prob"] for r in train.score_classifier(model, unseen).collect()]
    assert all(p is not None and 0 <= p <= 1 for p in probs)


def test_single_class_training_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y long")
    with pytest.raises(ValueError):
        train.train_classifier(df, "y", ["x"], None)


def test_attributions_and_baseline_add_up_to_the_prediction(spark):
    rng = random.Random(8)
    rows = [(rng.uniform(0, 10), rng.uniform(-5, 5), rng.uniform(100, 200)) for _ in range(300)]
    rows = [(a, b, c, 2 * a - 3 * b + 0.1 * c + rng.gauss(0, 0.1)) for a, b, c in rows]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model, _, _, meta = train.train_regressor(df, "y", ["a", "b", "c"], F.lit(False))
    out = linear_attributions(model, meta, df.limit(20), ["a", "b", "c"], top_k=3).collect()
    for r in out:
        total = r.baseline_prediction + sum(t.attribution for t in r.top_feature_attributions)
        assert total == pytest.approx(r.predicted_price_usd, rel=1e-9, abs=1e-9)
        mags = [abs(t.attribution) for t in r.top_feature_attributions]
        assert mags == sorted(mags, reverse=True)
    top1 = linear_attributions(model, meta, df.limit(5), [], top_k=1).collect()
    assert all(len(r.top_feature_attributions) == 1 for r in top1)


def test_each_point_is_assigned_its_nearest_centre(spark):
    rng = random.Random(9)
    rows = [(rng.gauss(cx, 1), rng.gauss(cy, 1), rng.gauss(cz, 50))
            for cx, cy, cz in [(0, 0, 100), (10, 0, 500), (0, 10, 900), (10, 10, 1300), (5, 5, 2000)] for _ in range(60)]
    df = spark.createDataFrame(rows, "p double, q double, r double")
    model = train.train_kmeans(df, ["p", "q", "r"], k=5)
    centres = np.array([c for c in model.stages[-1].clusterCenters()])
    scored = model.transform(df).select(vector_to_array("features").alias("f"), "__cluster").collect()
    for row in scored:
        d = ((centres - np.array(row.f)) ** 2).sum(axis=1)
        assert d[row["__cluster"]] == pytest.approx(d.min())
    assert len({row["__cluster"] for row in scored}) == 5


def test_metrics_of_a_fixed_score_formula(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y long, p double")
    m = metrics.classification_metrics(df, "y", "p")
    assert m["roc_auc"] == pytest.approx(0.75) and m["accuracy"] == pytest.approx(0.75)


def test_large_training_inputs_are_dealt_out_by_rows(spark):
    spread = train.cache_spread(spark.range(5000).coalesce(1), partition_rows=100)
    try:
        sizes = spread.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert sum(sizes) == 5000 and max(sizes) <= 110 and spread.storageLevel.useMemory
    finally:
        spread.unpersist()


def test_stored_training_rows_are_dealt_out_without_a_sort(spark, tmp_path, capsys):
    spark.range(5000).withColumn("v", F.col("id") % 7).coalesce(1).write.parquet(str(tmp_path / "rows"))
    spread = train.cache_spread(spark.read.parquet(str(tmp_path / "rows")), partition_rows=100, stored=True)
    try:
        sizes = spread.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert sizes == [100] * 50 and spread.columns == ["id", "v"]
        assert sorted(r.id for r in spread.collect()) == list(range(5000))
        spread.explain()
        # Only dealing out in turn sorts the rows first.
        assert "RoundRobin" not in capsys.readouterr().out
    finally:
        spread.unpersist()


def test_held_out_metrics_read_the_stored_scores(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, rng.random(), int(rng.random() < 0.5)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, x double, y long")
    holdout = F.col("id") >= 300

    def keep(scored):
        scored.select("id", "y", "__prob").write.parquet(str(tmp_path / "scores"))
        return spark.read.parquet(str(tmp_path / "scores"))

    _, kept, scored, _ = train.train_classifier(df, "y", ["x"], holdout, keep=keep)
    _, plain, _, _ = train.train_classifier(df, "y", ["x"], holdout)
    assert scored.columns == ["id", "y", "__prob"] and scored.count() == 100
    assert kept == pytest.approx(plain)


def test_cache_spread_spreads_only_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = train.cache_spread(spark.range(100).coalesce(1))
    wide = train.cache_spread(spark.range(1000).repartition(cores * 2))
    try:
        assert narrow.rdd.getNumPartitions() == cores and narrow.count() == 100
        assert wide.rdd.getNumPartitions() == cores * 2 and wide.count() == 1000
        assert narrow.storageLevel.useMemory and wide.storageLevel.useMemory
    finally:
        narrow.unpersist()
        wide.unpersist()
