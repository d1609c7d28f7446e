"""Jobs over the viewing service's subscribers, watch history and movie catalogue."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import row_checksum
from tessera.operators import churn, panel, quality
from tessera.sources.exports import read_export
from tessera.sources.store import Workspace, report
from tessera.sources.tables import scan

#: The day on which recency is counted unless a job is given another.
AS_OF = dt.date(2026, 1, 1)
DEDUP_PREFERENCE = ["progress_percentage", "watch_duration_minutes", "user_rating"]


#: The service's exports, column by column.
EXPORT_SCHEMAS = {
    "subscribers": "user_id string, age double, gender string, country string, subscription_plan string, monthly_spend double, "
                   "household_size double, primary_device string, is_active boolean",
    "watch_history": "user_id string, movie_id string, watch_date date, device_type string, progress_percentage double, "
                     "watch_duration_minutes double, user_rating double",
    "movies": "movie_id string, title string, content_type string, genre string, release_year bigint, duration_minutes double",
}


def load_exports(ws: Workspace, folder: str) -> DataFrame:
    """Load ``<folder>/<table>.csv`` of every export into a typed table of its own, and profile the loaded columns."""
    profiles = []
    for name, schema in EXPORT_SCHEMAS.items():
        loaded = ws.save(read_export(ws.spark, f"{folder}/{name}.csv", schema), f"loaded_{name}")
        report("load_exports", **{name: loaded.count()})
        profiles.append(quality.column_profile(loaded, name))
    return reduce(DataFrame.unionByName, profiles)


def dedup_history(ws: Workspace, store: bool = True) -> DataFrame:
    """Deduplicated watch history, stored as ``watch_history_dedup`` with before/after counts.

    The counts come from the Parquet footers of the input and the written table, not from rescans.
    """
    raw = scan(ws.spark, ws.data_dir, "watch_history")
    dedup = quality.dedup_keep_best(raw, quality.SESSION_KEY, DEDUP_PREFERENCE)
    if not store:
        return dedup
    out = ws.save(dedup, "watch_history_dedup")
    report("watch_history_dedup", rows_before=raw.count(), rows_after=out.count())
    return out


def watch_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, movie, date, device): the most complete session; stored and counted."""
    return dedup_history(Workspace(spark, data_dir))


WATCH_HISTORY_DEDUP_SQL = """
SELECT user_id, movie_id, watch_date, device_type, progress_percentage, watch_duration_minutes, user_rating
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, watch_date, device_type
        ORDER BY progress_percentage DESC NULLS LAST, watch_duration_minutes DESC NULLS LAST,
                 user_rating DESC NULLS LAST) AS rn FROM watch_history) WHERE rn = 1
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of the viewing tables and the deduplicated history count."""
    ws = Workspace(spark, data_dir)
    return quality.row_counts({
        "subscribers": scan(spark, data_dir, "subscribers"),
        "watch_history": scan(spark, data_dir, "watch_history"),
        "movies": scan(spark, data_dir, "movies"),
        "watch_history_dedup": dedup_history(ws, store=False),
    })


TABLE_ROW_COUNTS_SQL = """
SELECT 'subscribers' AS table_name, count(*)::BIGINT AS row_count FROM subscribers
UNION ALL SELECT 'watch_history', count(*) FROM watch_history
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'watch_history_dedup', count(*) FROM
  (SELECT DISTINCT user_id, movie_id, watch_date, device_type FROM watch_history)
"""


def subscriber_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missingness(scan(spark, data_dir, "subscribers"), ["country", "subscription_plan", "age"])


SUBSCRIBER_MISSINGNESS_SQL = """
SELECT count(*)::BIGINT AS total_rows,
  round(100.0 * count(*) FILTER (WHERE country IS NULL) / count(*), 2) AS pct_country_missing,
  round(100.0 * count(*) FILTER (WHERE subscription_plan IS NULL) / count(*), 2) AS pct_subscription_plan_missing,
  round(100.0 * count(*) FILTER (WHERE age IS NULL) / count(*), 2) AS pct_age_missing
FROM subscribers
"""


def plan_missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    out = quality.missingness_by(scan(spark, data_dir, "subscribers"), "subscription_plan", "country")
    return out.select("country", "total_rows", F.col("missing_count").alias("missing_plan_tier_count"),
                      F.col("pct_missing").alias("pct_subscription_plan_missing"))


PLAN_MISSING_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE subscription_plan IS NULL)::BIGINT AS missing_plan_tier_count,
  round(100.0 * count(*) FILTER (WHERE subscription_plan IS NULL) / count(*), 2) AS pct_subscription_plan_missing
FROM subscribers GROUP BY country ORDER BY pct_subscription_plan_missing DESC
"""


def watch_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_groups(scan(spark, data_dir, "watch_history"), quality.SESSION_KEY, top=20)


WATCH_DUPLICATE_GROUPS_SQL = """
SELECT user_id, movie_id, watch_date, device_type, count(*)::BIGINT AS duplicate_count
FROM watch_history GROUP BY ALL HAVING count(*) > 1
ORDER BY duplicate_count DESC, user_id NULLS FIRST, movie_id NULLS FIRST, watch_date NULLS FIRST,
         device_type NULLS FIRST LIMIT 20
"""


def watch_minutes_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    dedup = dedup_history(Workspace(spark, data_dir))
    return quality.iqr_outliers(dedup, "watch_duration_minutes")


def _winsorized(ws: Workspace) -> tuple[DataFrame, float | None, float | None]:
    dedup = dedup_history(ws)
    robust, lo, hi = quality.winsorize(dedup, "watch_duration_minutes", "minutes_watched_capped")
    return ws.save(robust, "watch_history_robust"), lo, hi


def watch_minutes_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, then cap watch minutes at the 1st and 99th percentiles; stored as the robust table."""
    return _winsorized(Workspace(spark, data_dir))[0]


def winsorize_distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    robust, _, _ = _winsorized(ws)
    before = quality.describe_stage(robust, "watch_duration_minutes", "Before Winsorization")
    after = quality.describe_stage(robust, "minutes_watched_capped", "After Winsorization")
    return before.unionByName(after)


def anomaly_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    dedup = dedup_history(Workspace(spark, data_dir), store=False)
    subs = scan(spark, data_dir, "subscribers")
    movies = scan(spark, data_dir, "movies")
    return (quality.rule_flag(dedup, "flag_binge", F.col("watch_duration_minutes") > 480)
            .unionByName(quality.rule_flag(subs, "flag_age_extreme", (F.col("age") < 10) | (F.col("age") > 100)))
            .unionByName(quality.rule_flag(movies, "flag_duration_anomaly",
                                           (F.col("duration_minutes") < 15) | (F.col("duration_minutes") > 480))))


ANOMALY_FLAG_SUMMARY_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, watch_date, device_type
        ORDER BY progress_percentage DESC NULLS LAST, watch_duration_minutes DESC NULLS LAST,
                 user_rating DESC NULLS LAST) AS rn FROM watch_history) WHERE rn = 1)
SELECT 'flag_binge' AS flag_name, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE watch_duration_minutes > 480)::BIGINT AS flagged_count,
  round(100.0 * count(*) FILTER (WHERE watch_duration_minutes > 480) / count(*), 2) AS pct_of_rows FROM d
UNION ALL
SELECT 'flag_age_extreme', count(*), count(*) FILTER (WHERE age < 10 OR age > 100),
  round(100.0 * count(*) FILTER (WHERE age < 10 OR age > 100) / count(*), 2) FROM subscribers
UNION ALL
SELECT 'flag_duration_anomaly', count(*), count(*) FILTER (WHERE duration_minutes < 15 OR duration_minutes > 480),
  round(100.0 * count(*) FILTER (WHERE duration_minutes < 15 OR duration_minutes > 480) / count(*), 2) FROM movies
"""

# ---------------------------------------------------------------------------------------------------
# Static churn features


def subscriber_features(ws: Workspace, store: bool = False) -> DataFrame:
    """Subscriber rows with a non-NULL id and the churn label; optionally stored as the cleaned features
    and the labelled training table."""
    feats = churn.churn_features(scan(ws.spark, ws.data_dir, "subscribers"))
    if not store:
        return feats
    out = ws.save(feats, "cleaned_features")
    ws.save(out.filter(F.col("churn_label").isNotNull()).drop("user_id"), "churn_features")
    return out


def churn_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows with the churn label; stores ``cleaned_features`` and ``churn_features``."""
    return subscriber_features(Workspace(spark, data_dir), store=True)


CHURN_TRAINING_FEATURES_SQL = """
SELECT user_id, age, gender, country, subscription_plan, monthly_spend, household_size, primary_device,
  CAST(CASE WHEN is_active = false THEN 1 WHEN is_active = true THEN 0 END AS BIGINT) AS churn_label
FROM subscribers WHERE user_id IS NOT NULL
"""

_USERS_CTE = """
WITH f AS (SELECT user_id, age, gender, country, subscription_plan, monthly_spend, household_size, primary_device,
    CAST(CASE WHEN is_active = false THEN 1 WHEN is_active = true THEN 0 END AS BIGINT) AS churn_label
  FROM subscribers WHERE user_id IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, watch_date, device_type
        ORDER BY progress_percentage DESC NULLS LAST, watch_duration_minutes DESC NULLS LAST,
                 user_rating DESC NULLS LAST) AS rn FROM watch_history) WHERE rn = 1),
h AS (SELECT user_id, sum(watch_duration_minutes) AS total_minutes, max(watch_date) AS last_watch_date,
    bool_or(user_rating IS NOT NULL) AS has_rating FROM d GROUP BY user_id),
u AS (SELECT DISTINCT user_id, churn_label FROM f)
"""


def watch_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return churn.watch_time_buckets(subscriber_features(ws), dedup_history(ws, store=False))


WATCH_TIME_BUCKETS_SQL = _USERS_CTE + """
SELECT u.user_id, u.churn_label, h.total_minutes,
  CASE WHEN h.total_minutes IS NULL THEN 'Unknown' WHEN h.total_minutes < 100 THEN 'Low'
       WHEN h.total_minutes <= 300 THEN 'Medium' ELSE 'High' END AS watch_time_bucket
FROM u JOIN h USING (user_id)
"""


def binge_flag_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    buckets = watch_time_buckets(spark, data_dir)
    return churn.churn_rate_by(buckets.withColumn("flag_binge", churn.binge_flag()), ["flag_binge"])


BINGE_FLAG_CHURN_RATE_SQL = _USERS_CTE + """, b AS (SELECT u.churn_label, CASE WHEN h.total_minutes > 500 THEN 1 ELSE 0 END AS flag_binge
  FROM u JOIN h USING (user_id))
SELECT CAST(flag_binge AS BIGINT) AS flag_binge, count(*)::BIGINT AS total_users, sum(churn_label)::BIGINT AS churned_users,
  round(sum(churn_label) / count(*), 3) AS churn_rate FROM b GROUP BY flag_binge
"""


def plan_region_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = subscriber_features(Workspace(spark, data_dir)).filter(F.col("churn_label").isNotNull())
    out = churn.churn_rate_by(feats.withColumn("plan_region_combo", churn.plan_region_combo()), ["plan_region_combo"])
    return out.orderBy(F.desc("churn_rate"), F.asc_nulls_first("plan_region_combo")).limit(10)


PLAN_REGION_CHURN_RATE_SQL = _USERS_CTE + """
SELECT subscription_plan || '_' || country AS plan_region_combo, count(*)::BIGINT AS total_users,
  sum(churn_label)::BIGINT AS churned_users, round(sum(churn_label) / count(*), 3) AS churn_rate
FROM f WHERE churn_label IS NOT NULL GROUP BY 1 ORDER BY churn_rate DESC, plan_region_combo NULLS FIRST LIMIT 10
"""


def missing_flags_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    flags = churn.missing_flags(scan(spark, data_dir, "subscribers"), subscriber_features(ws),
                                dedup_history(ws, store=False))
    return churn.churn_rate_by(flags, ["is_missing_age_band", "is_missing_avg_rating"])


MISSING_FLAGS_CHURN_RATE_SQL = _USERS_CTE + """, pu AS (
  SELECT s.user_id, max(s.age) AS age FROM subscribers s WHERE s.user_id IS NOT NULL GROUP BY s.user_id),
lab AS (SELECT user_id, max(churn_label) AS churn_label FROM f GROUP BY user_id),
x AS (SELECT pu.user_id, lab.churn_label, CASE WHEN pu.age IS NULL THEN 1 ELSE 0 END AS is_missing_age_band,
    CASE WHEN coalesce(h.has_rating, false) THEN 0 ELSE 1 END AS is_missing_avg_rating
  FROM pu LEFT JOIN lab USING (user_id) LEFT JOIN h USING (user_id))
SELECT CAST(is_missing_age_band AS BIGINT) AS is_missing_age_band, CAST(is_missing_avg_rating AS BIGINT) AS is_missing_avg_rating,
  count(*)::BIGINT AS total_users, sum(churn_label)::BIGINT AS churned_users, round(sum(churn_label) / count(*), 3) AS churn_rate
FROM x GROUP BY 1, 2
"""


def recency_features(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return churn.recency(subscriber_features(ws), dedup_history(ws, store=False), as_of)


RECENCY_FEATURES_SQL = _USERS_CTE + """
SELECT u.user_id, u.churn_label, h.last_watch_date,
  CAST(DATE '2026-01-01' - h.last_watch_date AS BIGINT) AS days_since_last_watch
FROM u JOIN h USING (user_id)
"""


def recency_bucket_churn_rate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    rec = recency_features(spark, data_dir, as_of)
    return churn.churn_rate_by(rec.withColumn("recency_bucket", churn.recency_bucket()), ["recency_bucket"])


RECENCY_BUCKET_CHURN_RATE_SQL = _USERS_CTE + """, r AS (
  SELECT u.churn_label, CAST(DATE '2026-01-01' - h.last_watch_date AS BIGINT) AS d FROM u JOIN h USING (user_id))
SELECT CASE WHEN d IS NULL THEN 'Unknown' WHEN d < 30 THEN 'Active (<30 days)'
            WHEN d <= 90 THEN 'Dormant (30–90 days)' ELSE 'Inactive (>90 days)' END AS recency_bucket,
  count(*)::BIGINT AS total_users, sum(churn_label)::BIGINT AS churned_users, round(sum(churn_label) / count(*), 3) AS churn_rate
FROM r GROUP BY 1
"""


def enhanced_features(ws: Workspace, store: bool = False, as_of: dt.date = AS_OF) -> DataFrame:
    subs = scan(ws.spark, ws.data_dir, "subscribers")
    out = churn.enhanced_features(subs, subscriber_features(ws), dedup_history(ws, store=False), as_of)
    return ws.save(out, "churn_features_enhanced") if store else out


def churn_features_enhanced(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Labelled subscriber rows with history-derived features; stored as ``churn_features_enhanced``."""
    return enhanced_features(Workspace(spark, data_dir), store=True, as_of=as_of)


CHURN_FEATURES_ENHANCED_SQL = _USERS_CTE + """, pu AS (
  SELECT user_id, max(age) AS age FROM subscribers WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT f.user_id, f.age, f.gender, f.country, f.subscription_plan, f.monthly_spend, f.household_size, f.primary_device,
  f.churn_label, f.subscription_plan || '_' || f.country AS plan_region_combo,
  CAST(CASE WHEN h.total_minutes > 500 THEN 1 ELSE 0 END AS BIGINT) AS flag_binge,
  CASE WHEN h.user_id IS NULL THEN NULL WHEN h.total_minutes IS NULL THEN 'Unknown' WHEN h.total_minutes < 100 THEN 'Low'
       WHEN h.total_minutes <= 300 THEN 'Medium' ELSE 'High' END AS watch_time_bucket,
  CAST(DATE '2026-01-01' - h.last_watch_date AS BIGINT) AS days_since_last_watch,
  CAST(CASE WHEN pu.age IS NULL THEN 1 ELSE 0 END AS BIGINT) AS is_missing_age_band,
  CAST(CASE WHEN coalesce(h.has_rating, false) THEN 0 ELSE 1 END AS BIGINT) AS is_missing_avg_rating
FROM f LEFT JOIN h USING (user_id) LEFT JOIN pu USING (user_id)
"""

# ---------------------------------------------------------------------------------------------------
# The user x month panel


def build_panel(ws: Workspace, extended: bool = False, store: bool = True) -> DataFrame:
    users = scan(ws.spark, ws.data_dir, "subscribers")
    history = scan(ws.spark, ws.data_dir, "watch_history")
    out = panel.churn_panel(users, history, extended=extended)
    return ws.save(out, "feat_churn_lite") if store else out


def churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """User x month panel with rolling activity and next-month churn label; stored as ``feat_churn_lite``."""
    return build_panel(Workspace(spark, data_dir))


def churn_panel_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel plus distinct watch days, mean session minutes and days since the previous month start.

    Stored as ``feat_churn_lite`` too, in place of the plain panel, whose columns it keeps.
    """
    return build_panel(Workspace(spark, data_dir), extended=True)


_PANEL_CTE = """
WITH bounds AS (SELECT CAST(date_trunc('month', min(watch_date)) AS DATE) AS lo,
                       CAST(date_trunc('month', max(watch_date)) AS DATE) AS hi FROM watch_history),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
ids AS (SELECT DISTINCT user_id FROM subscribers WHERE user_id IS NOT NULL),
act AS (SELECT user_id, CAST(date_trunc('month', watch_date) AS DATE) AS month, count(*) AS sessions,
          sum(watch_duration_minutes) AS minutes, count(DISTINCT watch_date) AS days, avg(watch_duration_minutes) AS avg_min
        FROM watch_history WHERE watch_date IS NOT NULL GROUP BY 1, 2),
filled AS (SELECT i.user_id, m.month, coalesce(a.sessions, 0) AS sessions, coalesce(a.minutes, 0.0) AS minutes,
             coalesce(a.days, 0) AS days, coalesce(a.avg_min, 0.0) AS avg_min
           FROM ids i CROSS JOIN months m LEFT JOIN act a ON a.user_id = i.user_id AND a.month = m.month),
feat AS (SELECT *, sum(sessions) OVER w3 AS r3_sess, sum(minutes) OVER w3 AS r3_min,
           CASE WHEN lead(sessions) OVER w = 0 THEN 1 ELSE 0 END AS churn_next_month,
           month - lag(month, 1, DATE '1900-01-01') OVER w AS since
         FROM filled WINDOW w AS (PARTITION BY user_id ORDER BY month),
           w3 AS (PARTITION BY user_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""

CHURN_PANEL_SQL = _PANEL_CTE + """
SELECT f.user_id, f.month, CAST(f.r3_sess AS BIGINT) AS r3_sess, CAST(f.r3_min AS DOUBLE) AS r3_min,
  s.subscription_plan, s.country, s.age, CAST(f.churn_next_month AS BIGINT) AS churn_next_month
FROM feat f JOIN subscribers s ON s.user_id = f.user_id WHERE f.month < (SELECT hi FROM bounds)
"""

CHURN_PANEL_EXTENDED_SQL = _PANEL_CTE + """
SELECT f.user_id, f.month, CAST(f.r3_sess AS BIGINT) AS r3_sess, CAST(f.r3_min AS DOUBLE) AS r3_min,
  s.subscription_plan, s.country, s.age, CAST(f.churn_next_month AS BIGINT) AS churn_next_month,
  CAST(f.days AS BIGINT) AS unique_days_watched, CAST(f.avg_min AS DOUBLE) AS avg_watch_duration,
  CAST(f.since AS BIGINT) AS days_since_last_month_start
FROM feat f JOIN subscribers s ON s.user_id = f.user_id WHERE f.month < (SELECT hi FROM bounds)
"""

CHURN_LABEL_CHECKS_SQL = _PANEL_CTE + """, p AS (
  SELECT f.churn_next_month FROM feat f JOIN subscribers s ON s.user_id = f.user_id WHERE f.month < (SELECT hi FROM bounds))
SELECT 'rows_total' AS check_name, count(*)::BIGINT AS val FROM p
UNION ALL SELECT 'null_labels', count(*) FILTER (WHERE churn_next_month IS NULL) FROM p
UNION ALL SELECT 'class_0', count(*) FILTER (WHERE churn_next_month = 0) FROM p
UNION ALL SELECT 'class_1', count(*) FILTER (WHERE churn_next_month = 1) FROM p
"""


def staged_panel(ws: Workspace) -> DataFrame:
    """The same panel built through stored stages: months, grid, activity, filled, rolling, labels.

    Unlike :func:`tessera.operators.panel.churn_panel`, gaps are filled by a left join of the grid
    with the activity table and the rolling sums and labels are separate tables joined at the end,
    so the two builds share no plan and their agreement is a real check.
    """
    spark = ws.spark
    users = scan(spark, ws.data_dir, "subscribers")
    history = scan(spark, ws.data_dir, "watch_history")
    first, last = panel.month_bounds(history)
    ws.save(panel.month_calendar(spark, first, last), "panel_months")
    ids = panel.grid_ids(users, first, last)
    grid = ws.save(ids.select("user_id", F.explode(panel.month_sequence(first, last)).alias("month")), "panel_grid")
    activity = ws.save(panel.monthly_activity(history), "panel_monthly_activity")
    filled = ws.save(grid.join(activity, ["user_id", "month"], "left").select(
        "user_id", "month", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("minutes", F.lit(0.0)).cast("double").alias("minutes")), "panel_filled_activity")
    w = Window.partitionBy("user_id").orderBy("month")
    rolling = ws.save(filled.select("user_id", "month",
                                    F.sum("sessions").over(w.rowsBetween(-2, 0)).cast("bigint").alias("r3_sess"),
                                    F.sum("minutes").over(w.rowsBetween(-2, 0)).alias("r3_min")), "panel_rolling")
    labels = ws.save(filled.select("user_id", "month", F.lead("sessions").over(w).alias("next_sessions"))
                     .filter(F.col("next_sessions").isNotNull())
                     .select("user_id", "month", F.when(F.col("next_sessions") == 0, 1).otherwise(0).cast("bigint")
                             .alias("churn_next_month")), "panel_labels")
    attrs = users.filter(F.col("user_id").isNotNull()).select("user_id", "subscription_plan", "country", "age")
    return rolling.join(labels, ["user_id", "month"]).join(attrs, "user_id").select(*panel.PANEL_COLUMNS)


def panel_equivalence(one: DataFrame, staged: DataFrame, label: str = "churn_next_month") -> DataFrame:
    """Row, class and checksum differences between two builds of one table (0 everywhere = equal)."""
    def summary(df):
        return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("c0"),
                      F.count_if(F.col(label) == 1).alias("c1"), row_checksum(df).alias("h")).first()
    a, b = summary(one), summary(staged)
    rows = [("Row Count Difference", a["n"] - b["n"]), ("Class 0 Difference", a["c0"] - b["c0"]),
            ("Class 1 Difference", a["c1"] - b["c1"]),
            ("Checksum Hash Match (0=Match)", 0 if a["h"] == b["h"] else 1)]
    return one.sparkSession.createDataFrame(rows, "check_name string, value bigint")


CHURN_PANEL_EQUIVALENCE_SQL = """
SELECT check_name, CAST(value AS BIGINT) AS value FROM (VALUES ('Row Count Difference', 0), ('Class 0 Difference', 0),
  ('Class 1 Difference', 0), ('Checksum Hash Match (0=Match)', 0)) AS t(check_name, value)
"""


def churn_panel_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return panel_equivalence(build_panel(ws, store=False), staged_panel(ws))


def churn_label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_checks(build_panel(Workspace(spark, data_dir), store=False), "churn_next_month")

