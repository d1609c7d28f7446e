"""Jobs stay exact when one account holds a third of the rows (a shared, heavily used login)."""

import datetime as dt
import os
import random

import pytest

from oracle import assert_same
from tessera.plans import viewing

D0 = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    # Made-up subscribers and viewing sessions for the test; user "hot" owns a third of both tables.
    rng = random.Random(12)
    root = str(tmp_path_factory.mktemp("hot"))
    users = [(f"u{i}", float(rng.randint(18, 80)), "F", rng.choice(["US", "DE"]), rng.choice(["Basic", "Premium"]),
              9.5, 2.0, "TV", rng.choice([True, False, None])) for i in range(40)]
    users += [("hot", 33.0, "M", "US", "Premium", 19.0, 4.0, "TV", rng.choice([True, False])) for _ in range(20)]
    users += [(None, 50.0, None, "FR", "Basic", None, None, None, True)]
    history = []
    for i in range(1200):
        uid = "hot" if i % 3 == 0 else f"u{rng.randint(0, 45)}"
        history.append((uid, f"m{rng.randint(0, 30)}", D0 + dt.timedelta(days=rng.randint(0, 800)),
                        rng.choice(["TV", "Phone"]), float(rng.randint(0, 100)), float(rng.randint(1, 200)),
                        rng.choice([None, 1.0, 5.0])))
    history += history[:50]
    spark.createDataFrame(users, "user_id string, age double, gender string, country string, subscription_plan string, "
                                 "monthly_spend double, household_size double, primary_device string, is_active boolean"
                          ).coalesce(1).write.parquet(os.path.join(root, "subscribers.parquet"))
    spark.createDataFrame(history, "user_id string, movie_id string, watch_date date, device_type string, "
                                   "progress_percentage double, watch_duration_minutes double, user_rating double"
                          ).repartition(4).write.parquet(os.path.join(root, "watch_history.parquet"))
    return root


@pytest.mark.parametrize("job,sql", [
    (viewing.churn_panel, viewing.CHURN_PANEL_SQL),
    (viewing.churn_panel_extended, viewing.CHURN_PANEL_EXTENDED_SQL),
    (viewing.watch_history_dedup, viewing.WATCH_HISTORY_DEDUP_SQL),
    (viewing.watch_time_buckets, viewing.WATCH_TIME_BUCKETS_SQL),
], ids=["panel", "panel_extended", "dedup", "watch_time_buckets"])
def test_hot_account_results_match_reference_sql(spark, hot_dir, job, sql):
    assert_same(job(spark, hot_dir), hot_dir, sql)
