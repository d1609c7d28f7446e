"""Telemetry tables that grow: new polls are added once, and models follow without reading old rows again."""

import json
import random

import numpy as np
import pytest

from tessera.models import moments

DAY = 86_400


def add_polls(spark, folder, polls):
    """Write made-up polls: (poll id, query time, number of states)."""
    pick = random.Random(polls[0][0])

    def states(poll, count):
        return [[f"a{poll}-{i}", " call ", "X", None, 1, 1.0, 2.0, 3.0, pick.random() < 0.1, pick.uniform(50, 250), pick.uniform(0, 360),
                 pick.uniform(-9, 9), None, pick.uniform(0, 12_000), "1200", False, 0] for i in range(count)] or None

    rows = [(poll, at, json.dumps({"time": at, "states": states(poll, count)})) for poll, at, count in polls]
    spark.createDataFrame(rows, "poll_id long, query_time long, payload string").write.mode("append").parquet(f"{folder}/state_polls.parquet")


def test_fits_that_rows_do_not_determine_are_open(spark):
    pick = np.random.default_rng(1)
    x = pick.normal(size=(200, 3)) * [1, 1000, 0.01] + [5, 1e5, 0]
    x[:, 2] = x[:, 0] * 2 - 3  # the third follows the first
    y = 2 * x[:, 1] + x[:, 0]
    frame = spark.createDataFrame([tuple(map(float, row)) for row in np.column_stack([x, y])], "a double, b double, c double, y double")

    def fit(columns, rows=frame):
        return moments.solve(moments.merged(rows.agg(*moments.moments(columns)).collect()), len(columns) - 1)

    intercept, weights = fit(["a", "b", "c", "y"])
    assert intercept is None and weights[0] is None and weights[2] is None and weights[1] == pytest.approx(2)
    intercept, weights = fit(["a", "b", "y"])
    assert intercept == pytest.approx(0, abs=1e-4) and weights == pytest.approx([1, 2])
    assert fit(["a", "y"], frame.limit(1)) == (None, [None]) and fit(["a", "y"], frame.limit(0)) == (None, [None])
