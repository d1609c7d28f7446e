"""End-to-end jobs on the smallest dataset, checked against values derived independently."""

import math
import os

import pytest
from tessera.plans import viewing


def _dedup_minutes(data_dir):
    from oracle import duckdb_rows
    _, rows = duckdb_rows(data_dir, viewing.WATCH_HISTORY_DEDUP_SQL)
    return rows, sorted(r[5] for r in rows if r[5] is not None)


def _rank_ok(value, values, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_iqr_outliers_meet_their_rank_and_count_promises(spark, sub):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    rows, values = _dedup_minutes(data_dir)
    r = viewing.watch_minutes_iqr_outliers(spark, data_dir).collect()[0]
    assert _rank_ok(r.Q1, values, 0.25) and _rank_ok(r.Q3, values, 0.75)
    assert r.IQR == pytest.approx(r.Q3 - r.Q1)
    assert r.lower_bound == pytest.approx(r.Q1 - 1.5 * r.IQR) and r.upper_bound == pytest.approx(r.Q3 + 1.5 * r.IQR)
    outliers = sum(1 for v in values if v < r.lower_bound or v > r.upper_bound)
    assert (r.total_rows, r.outlier_count) == (len(rows), outliers)
    assert r.pct_outliers == round(100 * outliers / len(rows), 2)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_winsorized_minutes_are_clipped_to_percentiles_of_the_column(spark, sub):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    rows, values = _dedup_minutes(data_dir)
    out = viewing.watch_minutes_winsorize(spark, data_dir).collect()
    assert len(out) == len(rows)
    capped = [r.minutes_watched_capped for r in out if r.minutes_watched_capped is not None]
    lo, hi = min(capped), max(capped)
    assert _rank_ok(lo, values, 0.01) and _rank_ok(hi, values, 0.99)
    for r in out:
        m = r.watch_duration_minutes
        assert r.minutes_watched_capped == (None if m is None else min(max(m, lo), hi))
    cmp = {r.stage: r for r in viewing.winsorize_distribution_compare(spark, data_dir).collect()}
    before, after = cmp["Before Winsorization"], cmp["After Winsorization"]
    assert (before.min_value, before.max_value) == (values[0], values[-1])
    assert (after.min_value, after.max_value) == (lo, hi)
    assert _rank_ok(before.median_value, values, 0.5)


def test_cluster_centres_are_the_means_of_their_assignments(spark, sf0001):
    from tessera.plans import airline
    assigned = airline.flight_kmeans_clusters(spark, sf0001).collect()
    centres = {(r.centroid_id, r.feature): r.numerical_value
               for r in airline.flight_cluster_centroids(spark, sf0001).collect()}
    assert sorted({r.CENTROID_ID for r in assigned}) == [1, 2, 3, 4, 5]
    for cid in range(1, 6):
        rows = [r for r in assigned if r.CENTROID_ID == cid]
        for feature in ("DepDelay", "ArrDelay", "Distance"):
            mean = sum(getattr(r, feature) for r in rows) / len(rows)
            assert centres[(cid, feature)] == pytest.approx(mean, rel=1e-6, abs=1e-6)
