"""Suggestions and cohorts on made-up viewing, with one account that watched nearly everything."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from tessera.operators.audience import co_watched, retention_cohorts

SCHEMA = "user_id string, movie_id string, watch_date date"


def test_common_viewers_equal_all_pairs(spark):
    pick = random.Random(1)
    rows = [("heavy", f"M{i:03}", None) for i in range(120)] * 2
    rows += [(f"u{pick.randrange(40)}", f"M{int(pick.triangular(0, 130, 5)):03}", None) for _ in range(500)] + [(None, "M001", None), ("x", "alone", None)]
    viewers = {}
    for user, title, _ in rows:
        if user:
            viewers.setdefault(user, set()).add(title)
    pairs = Counter(pair for titles in viewers.values() for pair in permutations(titles, 2))
    expected = set()
    for title in {one for one, _ in pairs}:
        best = sorted((-count, other) for (one, other), count in pairs.items() if one == title)[:10]
        expected |= {(title, other, -count, place) for place, (count, other) in enumerate(best, 1)}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for paired in (7, 200):
        found = co_watched(frame, paired=paired).select("movie_id", "other_movie_id", "common_viewers", "place").collect()
        assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_cohorts_show_months_without_viewers(spark):
    day = dt.date
    rows = [("a", "M", day(2023, 11, 30)), ("a", "M", day(2023, 11, 30)), ("a", "M", day(2024, 2, 1)), ("b", "M", day(2023, 11, 1)),
            ("c", "M", day(2024, 1, 31)), (None, "M", day(2022, 1, 1)), ("d", "M", None)]
    found = retention_cohorts(spark.createDataFrame(rows, SCHEMA)).orderBy("cohort_month", "months_since").collect()
    assert [tuple(row) for row in found] == [
        (day(2023, 11, 1), 0, 2, 2, 100.0), (day(2023, 11, 1), 1, 2, 0, 0.0), (day(2023, 11, 1), 2, 2, 0, 0.0), (day(2023, 11, 1), 3, 2, 1, 50.0),
        (day(2024, 1, 1), 0, 1, 1, 100.0), (day(2024, 1, 1), 1, 1, 0, 0.0),
    ]
    assert retention_cohorts(spark.createDataFrame([], SCHEMA)).count() == 0
