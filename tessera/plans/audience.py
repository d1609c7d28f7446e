"""Jobs about the viewing service's audience: suggestions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audience
from tessera.plans.viewing import WATCH_HISTORY_DEDUP_SQL, dedup_history
from tessera.sources.store import Workspace
from tessera.sources.tables import scan


def co_watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title the ten others that most of its viewers also watched, with their names."""
    titles = scan(spark, data_dir, "movies").select("movie_id", "title")
    found = audience.co_watched(scan(spark, data_dir, "watch_history"))
    others = titles.select(F.col("movie_id").alias("other_movie_id"), F.col("title").alias("other_title"))
    return found.join(titles, "movie_id", "left").join(others, "other_movie_id", "left").select(
        "movie_id", "place", "title", "other_movie_id", "other_title", "common_viewers")


CO_WATCHED_TITLES_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id FROM watch_history WHERE user_id IS NOT NULL),
p AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_viewers
  FROM w a JOIN w b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY common_viewers DESC, other_movie_id) AS place FROM p)
SELECT r.movie_id, place, m.title, other_movie_id, o.title AS other_title, common_viewers
FROM r LEFT JOIN movies m USING (movie_id) LEFT JOIN movies o ON o.movie_id = other_movie_id WHERE place <= 10
"""


def viewing_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.retention_cohorts(scan(spark, data_dir, "watch_history"))


VIEWING_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', watch_date)::DATE AS month FROM watch_history
  WHERE user_id IS NOT NULL AND watch_date IS NOT NULL),
u AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
c AS (SELECT cohort, count(*) AS cohort_users FROM u GROUP BY cohort),
g AS (SELECT c.*, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS months_since FROM c),
a AS (SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS active_users
  FROM u JOIN m USING (user_id) GROUP BY ALL)
SELECT cohort AS cohort_month, months_since, cohort_users, coalesce(active_users, 0) AS active_users,
  100.0 * coalesce(active_users, 0) / cohort_users AS retention_pct
FROM g LEFT JOIN a USING (cohort, months_since)
"""


def monthly_viewer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn features of every viewer and month, stored as ``monthly_engagement``."""
    ws = Workspace(spark, data_dir)
    titles = scan(spark, data_dir, "movies")
    return ws.save(audience.monthly_engagement(dedup_history(ws, store=False), titles), "monthly_engagement")


MONTHLY_VIEWER_ENGAGEMENT_SQL = "WITH h AS (" + WATCH_HISTORY_DEDUP_SQL + """),
s AS (SELECT h.*, date_trunc('month', watch_date)::DATE AS month, genre, release_year FROM h LEFT JOIN movies USING (movie_id)
  WHERE user_id IS NOT NULL AND watch_date IS NOT NULL),
d AS (SELECT DISTINCT user_id, month, watch_date::DATE AS day FROM s),
g AS (SELECT *, day - lag(day) OVER w AS gap, day - (row_number() OVER w)::INTEGER AS run FROM d WINDOW w AS (PARTITION BY user_id, month ORDER BY day)),
k AS (SELECT user_id, month, max(n) AS longest_streak FROM (SELECT user_id, month, run, count(*) AS n FROM g GROUP BY ALL) GROUP BY ALL),
m AS (SELECT user_id, month, avg(gap) AS mean_gap_days FROM g GROUP BY ALL),
f AS (SELECT DISTINCT ON (user_id, month) user_id, month, genre AS top_genre FROM
  (SELECT user_id, month, genre, count(*) AS n FROM s WHERE genre IS NOT NULL GROUP BY ALL) ORDER BY user_id, month, n DESC, genre)
SELECT s.user_id, s.month, any_value(longest_streak) AS longest_streak, any_value(mean_gap_days) AS mean_gap_days,
  100.0 * count(*) FILTER (WHERE progress_percentage >= 100) / nullif(count(progress_percentage), 0) AS completed_pct,
  count(DISTINCT lower(trim(device_type))) AS devices, count(DISTINCT genre) AS genres, any_value(top_genre) AS top_genre,
  100.0 * coalesce(sum(watch_duration_minutes) FILTER (WHERE watch_duration_minutes >= 0 AND release_year = year(watch_date)), 0)
    / nullif(sum(watch_duration_minutes) FILTER (WHERE watch_duration_minutes >= 0 AND release_year IS NOT NULL), 0) AS new_release_pct
FROM s JOIN k USING (user_id, month) JOIN m USING (user_id, month) LEFT JOIN f USING (user_id, month) GROUP BY s.user_id, s.month
"""
