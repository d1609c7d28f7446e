"""Model metrics against brute-force computations on small frames built here."""

import math
import random

import numpy as np
import pytest

from tessera.models import metrics


@pytest.mark.parametrize("values", [
    [5.0],
    [3.0, 1.0],
    [float(v) for v in range(1, 1002)],
    [float(v) for v in range(1000)],
    [7.0] * 600 + [1.0, 2.0, 9.0],
    [1.0] * 500 + [2.0] * 500,
    [round(random.Random(7).gauss(0, 1), 3) for _ in range(3000)],
])
def test_exact_median_matches_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    # a tiny gather limit forces several narrowing rounds
    assert metrics.exact_median(df, "x", max_gather=16) == pytest.approx(float(np.median(values)))
    assert metrics.exact_median(df, "x") == pytest.approx(float(np.median(values)))


def test_exact_median_of_nothing(spark):
    assert metrics.exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_regression_metrics_match_numpy(spark):
    rng = random.Random(3)
    rows = [(float(y), float(y + rng.uniform(-2, 2))) for y in range(5, 55)]
    df = spark.createDataFrame(rows, "y double, p double")
    m = metrics.regression_metrics(df, "y", "p")
    y = np.array([r[0] for r in rows])
    p = np.array([r[1] for r in rows])
    e = y - p
    assert m["mean_absolute_error"] == pytest.approx(np.mean(np.abs(e)))
    assert m["mean_squared_error"] == pytest.approx(np.mean(e * e))
    assert m["mean_squared_log_error"] == pytest.approx(np.mean((np.log1p(p) - np.log1p(y)) ** 2))
    assert m["median_absolute_error"] == pytest.approx(np.median(np.abs(e)))
    assert m["r2_score"] == pytest.approx(1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2))
    assert m["explained_variance"] == pytest.approx(1 - np.var(e) / np.var(y))


def test_msle_is_null_when_a_value_is_at_or_below_minus_one(spark):
    df = spark.createDataFrame([(1.0, 2.0), (-1.0, 0.0)], "y double, p double")
    assert metrics.regression_metrics(df, "y", "p")["mean_squared_log_error"] is None


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_classification_metrics_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)] + [(1, 0.5), (0, 0.5)]
    df = spark.createDataFrame(rows, "y long, p double")
    m = metrics.classification_metrics(df, "y", "p")
    tp = sum(1 for y, p in rows if p > 0.5 and y == 1)
    fp = sum(1 for y, p in rows if p > 0.5 and y == 0)
    fn = sum(1 for y, p in rows if p <= 0.5 and y == 1)
    correct = sum(1 for y, p in rows if (p > 0.5) == (y == 1))
    clip = [min(max(p, 1e-15), 1 - 1e-15) for _, p in rows]
    loss = -sum(math.log(c) if y == 1 else math.log(1 - c) for (y, _), c in zip(rows, clip)) / len(rows)
    assert m["precision"] == pytest.approx(tp / (tp + fp))
    assert m["recall"] == pytest.approx(tp / (tp + fn))
    assert m["accuracy"] == pytest.approx(correct / len(rows))
    assert m["log_loss"] == pytest.approx(loss)
    assert m["roc_auc"] == pytest.approx(_brute_auc(rows))


def test_single_class_has_no_auc(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "y long, p double")
    assert metrics.classification_metrics(df, "y", "p")["roc_auc"] is None


def test_curves_count_scores_at_or_above_each_threshold(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(400)] + [(1, 1.0), (0, 0.0), (1, 0.3)]
    df = spark.createDataFrame(rows, "y long, p double")
    roc = metrics.roc_curve(df, "y", "p").collect()
    for r in roc:
        t = r.threshold
        assert r.true_positives == sum(1 for y, p in rows if y == 1 and p >= t)
        assert r.false_positives == sum(1 for y, p in rows if y == 0 and p >= t)
        assert r.true_negatives == sum(1 for y, p in rows if y == 0 and p < t)
        assert r.false_negatives == sum(1 for y, p in rows if y == 1 and p < t)
    pr = metrics.pr_curve(df, "y", "p").collect()
    best = metrics.best_f1_threshold(metrics.pr_curve(df, "y", "p")).collect()[0]
    f1s = [2 * r.precision * r.recall / (r.precision + r.recall) for r in pr
           if r.precision is not None and r.recall is not None and r.precision + r.recall > 0]
    assert best.f1_score == pytest.approx(max(f1s))


def test_confusion_matrix_counts(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (1, 0)], "y long, yhat long")
    got = {r.expected_label: (r.predicted_0, r.predicted_1) for r in metrics.confusion_matrix(df, "y", "yhat").collect()}
    assert got == {0: (1, 1), 1: (1, 2)}
