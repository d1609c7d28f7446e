"""What viewers watch together, and how long they keep watching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Titles of one viewer that a single task pairs with all the others.
PAIRED_TITLES = 200


def co_watched(history: DataFrame, most: int = 10, paired: int = PAIRED_TITLES) -> DataFrame:
    """For each title the ``most`` others that share the most viewers: ``movie_id, place, other_movie_id, common_viewers``.

    Only titles with a common viewer are ever paired. A viewer's titles are dealt into groups of about ``paired``, and each
    group meets all titles of that viewer in a task of its own, so one account with thousands of titles is spread out.
    Pairs are counted before they are shuffled, and once for both directions.
    """
    watched = history.where("user_id IS NOT NULL AND movie_id IS NOT NULL").select("user_id", "movie_id").distinct()
    groups = watched.groupBy("user_id").agg(F.ceil(F.count("*") / paired).cast("int").alias("groups")).where("groups > 0")
    titles = watched.join(groups, "user_id")
    dealt = titles.select("user_id", F.pmod(F.xxhash64("movie_id"), F.col("groups")).cast("int").alias("group"), F.col("movie_id").alias("a"))
    copied = titles.select("user_id", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.col("movie_id").alias("b"))
    pairs = dealt.join(copied, ["user_id", "group"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("common_viewers"))
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(one).alias("movie_id"), F.col(other).alias("other_movie_id"), "common_viewers")
                                           for one, other in ("ab", "ba")])))
    order = Window.partitionBy("movie_id").orderBy(F.desc("common_viewers"), "other_movie_id")
    return both.withColumn("place", F.row_number().over(order).cast("long")).where(F.col("place") <= most)


def retention_cohorts(history: DataFrame) -> DataFrame:
    """Of the users who first watched in a month, how many watch in each later month up to the newest one.

    A user's sessions shrink to one row per month before anything else, so heavy accounts weigh no more than others.
    """
    months = history.where("user_id IS NOT NULL AND watch_date IS NOT NULL").select(
        "user_id", (F.year("watch_date") * 12 + F.month("watch_date") - 1).alias("month")).distinct()
    active = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months")).select(
        "cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active_users"))
    # From here on there is at most one row per pair of months.
    newest = active.agg(F.max("month")).first()[0]
    cohorts = active.where("month = cohort").select(
        "cohort", F.col("active_users").alias("cohort_users"), F.explode(F.sequence("cohort", F.lit(newest).cast("int"))).alias("month"))
    users = F.coalesce("active_users", F.lit(0))
    return cohorts.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.pmod("cohort", F.lit(12)) + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("long").alias("months_since"), "cohort_users", users.alias("active_users"),
        (users * 100.0 / F.col("cohort_users")).alias("retention_pct"))


def monthly_engagement(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Streaks, rhythm, completion, devices and tastes of every viewer per month with sessions.

    ``titles`` has one row per ``movie_id``. A month's dates are the bits of one integer and its genres are counted
    before they are gathered, so a heavy account never brings its single sessions to one task.
    """
    known = titles.select("movie_id", "genre", "release_year")
    minutes = F.when(F.col("release_year").isNotNull() & (F.col("watch_duration_minutes") >= 0), F.col("watch_duration_minutes"))
    by_genre = sessions.where("user_id IS NOT NULL AND watch_date IS NOT NULL").join(known, "movie_id", "left").groupBy(
        "user_id", F.trunc("watch_date", "month").alias("month"), "genre").agg(
        F.count("*").alias("sessions"), F.expr("bit_or(shiftleft(1L, day(watch_date)))").alias("days"),
        F.count("progress_percentage").alias("measured"), F.count_if(F.col("progress_percentage") >= 100).alias("completed"),
        F.collect_set(F.lower(F.trim("device_type"))).alias("devices"), F.sum(minutes).alias("minutes"),
        F.sum(F.when(F.col("release_year") == F.year("watch_date"), minutes)).alias("new_minutes"))
    favourite = F.when(F.col("genre").isNotNull(), F.struct(-F.col("sessions"), "genre"))
    months = by_genre.groupBy("user_id", "month").agg(
        F.bit_or("days").alias("days"), F.sum("measured").alias("measured"), F.sum("completed").alias("completed"),
        F.size(F.array_distinct(F.flatten(F.collect_set("devices")))).cast("long").alias("devices"), F.count("genre").alias("genres"),
        F.min(favourite)["genre"].alias("top_genre"), F.sum("minutes").alias("minutes"), F.sum("new_minutes").alias("new_minutes"))
    dates = F.bin("days")
    rhythm = (F.length(dates) - 1 - F.length(F.regexp_extract(dates, "1(0*)$", 1))) / (F.bit_count("days") - 1)
    return months.select(
        "user_id", "month", F.array_max(F.transform(F.split(dates, "0"), F.length)).cast("long").alias("longest_streak"),
        F.when(F.bit_count("days") > 1, rhythm).alias("mean_gap_days"),
        F.when(F.col("measured") > 0, F.col("completed") * 100.0 / F.col("measured")).alias("completed_pct"), "devices", "genres", "top_genre",
        F.when(F.col("minutes") > 0, F.coalesce("new_minutes", F.lit(0.0)) * 100.0 / F.col("minutes")).alias("new_release_pct"))
