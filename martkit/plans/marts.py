"""Lesson-view marts in three styles: summable partials, mergeable states and snapshots.

Every incremental mart is written as the partial or state rows of each load, one partition per
load (``load_id``), and read back by merging them, so a load can be replayed (its partition is
overwritten) and loads can arrive in any order.  The daily-views partials also keep the hourly
``batch_id`` that first delivered the views, which compaction uses.  A view counts once: re-delivered ``view_id`` rows are folded into the
load that first delivered them (:func:`martkit.operators.dedup.first_delivery`).

Each ``*_job(spark, tables_dir)`` function reads the platform tables from ``tables_dir``,
writes the mart below the session's shared folder and returns the mart's read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.scalar import round_half_even
from martkit.operators import states
from martkit.operators.dedup import MART_VIEW_COLUMNS, first_delivery
from martkit.session import table, workspace
from martkit.sources import tables

# ---------------------------------------------------------------------------------------------
# SQL (DuckDB) stating what each mart's read returns; tests compare the jobs with it.

DAILY_VIEWS_SQL = """
SELECT lesson_id, view_date, count(DISTINCT view_id)::BIGINT AS total_views
FROM lesson_views GROUP BY lesson_id, view_date ORDER BY view_date, lesson_id
"""

LESSON_STATS_SQL = """
SELECT lesson_id, count(DISTINCT view_id)::BIGINT AS total_views,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       min(viewed_at) AS first_view_at, max(viewed_at) AS last_view_at
FROM lesson_views GROUP BY lesson_id ORDER BY lesson_id
"""

LESSON_POPULARITY_SQL = """
WITH f AS (SELECT * FROM lesson_views
           QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY load_dttm, batch_id) = 1),
s AS (
  SELECT lesson_id, min(course_id) AS course_id, count(DISTINCT view_id)::BIGINT AS total_views,
         count(DISTINCT user_id)::BIGINT AS unique_users,
         min(viewed_at) AS first_view, max(viewed_at) AS last_view
  FROM f GROUP BY lesson_id)
SELECT s.lesson_id, l.title AS lesson_title, s.course_id, c.title AS course_title,
       s.total_views, s.unique_users, s.first_view, s.last_view
FROM s LEFT JOIN lessons l ON l.lesson_id = s.lesson_id
LEFT JOIN courses c ON c.course_id = s.course_id
ORDER BY s.lesson_id
"""

INACTIVE_USERS_SQL = """
SELECT l.user_id, l.name, l.email, l.age,
       count(DISTINCT e.course_id)::BIGINT AS registered_courses_count, l.registration_date
FROM learners l LEFT JOIN enrollments e ON e.user_id = l.user_id
WHERE l.user_id NOT IN (SELECT user_id FROM lesson_views)
GROUP BY l.user_id, l.name, l.email, l.age, l.registration_date
ORDER BY registered_courses_count DESC, l.user_id
"""

COURSE_COMPLETION_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, course_id FROM enrollments),
total AS (SELECT course_id, count(DISTINCT lesson_id) AS n FROM lessons
          WHERE course_id IS NOT NULL GROUP BY course_id),
seen AS (SELECT user_id, course_id, count(DISTINCT lesson_id) AS n FROM lesson_views
         WHERE course_id IS NOT NULL GROUP BY user_id, course_id)
SELECT p.user_id, u.name AS user_name, p.course_id, c.title AS course_title,
       t.n::BIGINT AS lessons_in_course, coalesce(s.n, 0)::BIGINT AS lessons_viewed,
       round_even(coalesce(s.n, 0)::DOUBLE / t.n * 100, 0) / 100 AS completion_rate
FROM pairs p JOIN learners u ON u.user_id = p.user_id
JOIN courses c ON c.course_id = p.course_id
LEFT JOIN total t ON t.course_id = p.course_id
LEFT JOIN seen s ON s.user_id = p.user_id AND s.course_id = p.course_id
ORDER BY p.course_id, p.user_id
"""

WATCH_TIME_AVG_SQL = """
WITH v AS (SELECT view_id, lesson_id, watch_seconds FROM lesson_views
           QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY load_dttm, batch_id) = 1)
SELECT lesson_id, count(watch_seconds)::BIGINT AS watch_views,
       sum(watch_seconds)::BIGINT AS total_watch_seconds,
       CASE WHEN count(watch_seconds) = 0 THEN NULL
            ELSE sum(watch_seconds)::DOUBLE / count(watch_seconds) END AS avg_watch_seconds
FROM v GROUP BY lesson_id ORDER BY lesson_id
"""


# ---------------------------------------------------------------------------------------------
# Writing and reading per-load mart tables.

def write_loads(df: DataFrame, path: str, load_id: str) -> None:
    """Write the state rows of one load into the mart's partition ``load_id=<load_id>``.

    Files are partitioned only by the write, so a whole-history backfill is one partition rather
    than one per hourly batch.  Replaying a load overwrites its own partition (dynamic partition
    overwrite) instead of adding to it.
    """
    (df.withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))


# ---------------------------------------------------------------------------------------------
# Additive mart: daily views per lesson.

def daily_view_partials(first_views: DataFrame) -> DataFrame:
    """Partial counts per (load, lesson, date) of views first delivered in that load."""
    return (first_views.groupBy("batch_id", "lesson_id", "view_date")
            .agg(F.count(F.lit(1)).alias("total_views")))


def read_daily_views(partials: DataFrame) -> DataFrame:
    """Sum the partial counts per (lesson, date), ordered by date then lesson."""
    return (partials.groupBy("lesson_id", "view_date")
            .agg(F.sum("total_views").cast("bigint").alias("total_views"))
            .orderBy("view_date", "lesson_id"))


def daily_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily-views partials mart from the fact and return its read."""
    path = workspace(spark, "mart_daily_views")
    views = first_delivery(table(spark, tables_dir, "lesson_views"), same=MART_VIEW_COLUMNS)
    write_loads(daily_view_partials(views), path, "backfill")
    return read_daily_views(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# State mart: per-lesson totals, exact distinct viewers, first and last view.

def lesson_stat_states(first_views: DataFrame) -> DataFrame:
    """State rows of one load: per lesson and user the view count and min/max ``viewed_at``.

    There are never more state rows than views, and a hot lesson is spread over its viewers.
    The load itself is the partition the rows are written to.
    """
    return (first_views.groupBy("lesson_id", "user_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.min("viewed_at").alias("first_view_at"),
                 F.max("viewed_at").alias("last_view_at")))


def merge_lesson_stats(state_rows: DataFrame) -> DataFrame:
    """Merge the states of all loads: first per lesson and user, then per lesson."""
    per_user = (state_rows.groupBy("lesson_id", "user_id")
                .agg(F.sum("views").alias("views"),
                     F.min("first_view_at").alias("first_view_at"),
                     F.max("last_view_at").alias("last_view_at")))
    return (per_user.groupBy("lesson_id")
            .agg(F.sum("views").cast("bigint").alias("total_views"),
                 F.count("user_id").alias("unique_users"),
                 F.min("first_view_at").alias("first_view_at"),
                 F.max("last_view_at").alias("last_view_at")))


def read_lesson_stats(state_rows: DataFrame) -> DataFrame:
    return merge_lesson_stats(state_rows).orderBy("lesson_id")


def lesson_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lesson-stats state mart from the fact and return its merged read."""
    path = workspace(spark, "mart_lesson_stats")
    views = first_delivery(table(spark, tables_dir, "lesson_views"), same=MART_VIEW_COLUMNS)
    write_loads(lesson_stat_states(views), path, "backfill")
    return read_lesson_stats(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# State mart enriched at load time: lesson popularity with titles.

def popularity_states(first_views: DataFrame, lessons: DataFrame, courses: DataFrame) -> DataFrame:
    """Per-load popularity states, with lesson and course titles looked up at load time.

    One row per lesson carries its counts and titles; further rows, with nothing else, name its
    viewers.  Titles can be long, so they are stored once per lesson and load, and the views are
    aggregated before the lookups.
    """
    grouped = (first_views.groupingSets([["lesson_id"], ["lesson_id", "user_id"]], "lesson_id", "user_id")
               .agg(F.grouping("user_id").alias("whole"),
                    F.count(F.lit(1)).alias("views"),
                    F.max("batch_id").alias("last_batch"),
                    F.min("course_id").alias("course_id"),
                    F.min("viewed_at").alias("first_view"),
                    F.max("viewed_at").alias("last_view")))
    titles = lessons.select("lesson_id", F.col("title").alias("lesson_title"))
    course_titles = courses.select("course_id", F.col("title").alias("course_title"))
    of_lesson = F.col("whole") == 1
    measures = ["views", "last_batch", "course_id", "first_view", "last_view"]
    rows = (grouped.where(of_lesson | F.col("user_id").isNotNull())
            .select("lesson_id", "user_id", *[F.when(of_lesson, F.col(c)).alias(c) for c in measures],
                    F.when(of_lesson, F.col("lesson_id")).alias("titled_lesson")))
    return (rows.join(titles.withColumnRenamed("lesson_id", "titled_lesson"), "titled_lesson", "left")
            .join(course_titles, "course_id", "left")
            .withColumn("course", F.when(F.col("course_id").isNotNull(),
                                         F.struct("course_id", "course_title")))
            .select("lesson_id", "user_id", "last_batch", "lesson_title", "course", "views",
                    "first_view", "last_view"))


def read_popularity(state_rows: DataFrame) -> DataFrame:
    """Merge popularity states per lesson; the reported course is the smallest recorded one."""
    viewers = (state_rows.where(F.col("user_id").isNotNull()).select("lesson_id", "user_id").distinct()
               .groupBy("lesson_id").agg(F.count(F.lit(1)).alias("unique_users")))
    lessons = (state_rows.where(F.col("user_id").isNull()).groupBy("lesson_id")
               .agg(F.max_by("lesson_title", "last_batch").alias("lesson_title"),
                    F.min("course").alias("course"),
                    F.sum("views").cast("bigint").alias("total_views"),
                    F.min("first_view").alias("first_view"),
                    F.max("last_view").alias("last_view")))
    return (lessons.join(viewers, "lesson_id", "left")
            .select("lesson_id", "lesson_title", F.col("course.course_id").alias("course_id"),
                    F.col("course.course_title").alias("course_title"), "total_views",
                    F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
                    "first_view", "last_view")
            .orderBy("lesson_id"))


def lesson_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the popularity state mart (titles looked up per load) and return its read."""
    path = workspace(spark, "mart_lesson_popularity")
    views = first_delivery(table(spark, tables_dir, "lesson_views"), same=MART_VIEW_COLUMNS)
    write_loads(popularity_states(views, table(spark, tables_dir, "lessons"),
                                  table(spark, tables_dir, "courses")), path, "backfill")
    return read_popularity(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# Average watch time from (sum, count) states.

def watch_time_states(first_views: DataFrame) -> DataFrame:
    """State rows of one load: (sum, count) of non-null watch seconds per lesson."""
    return (first_views.groupBy("lesson_id")
            .agg(F.sum("watch_seconds").alias("watch_sum"),
                 F.count("watch_seconds").alias("watch_count")))


def read_watch_time(state_rows: DataFrame) -> DataFrame:
    merged = (state_rows.groupBy("lesson_id")
              .agg(F.sum("watch_count").cast("bigint").alias("watch_views"),
                   F.sum("watch_sum").cast("bigint").alias("total_watch_seconds")))
    return (merged.withColumn("total_watch_seconds",
                              F.when(F.col("watch_views") > 0, F.col("total_watch_seconds")))
            .withColumn("avg_watch_seconds",
                        states.avg_finish("total_watch_seconds", "watch_views"))
            .orderBy("lesson_id"))


def watch_time_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "mart_watch_time_avg")
    views = first_delivery(table(spark, tables_dir, "lesson_views"), same=MART_VIEW_COLUMNS)
    write_loads(watch_time_states(views), path, "backfill")
    return read_watch_time(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# Approximate distinct viewers from per-load HLL sketches.

def viewer_sketches(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """State rows of one load: an HLL sketch of ``user_id`` per lesson (relative error about
    0.8%).  Re-deliveries do not matter to distinct users."""
    return (views.groupBy("lesson_id")
            .agg(states.sketch_state("user_id", lg_k).alias("sketch")))


def read_viewer_sketches(state_rows: DataFrame) -> DataFrame:
    return (state_rows.groupBy("lesson_id")
            .agg(states.sketch_merge("sketch").alias("sketch"))
            .select("lesson_id", states.sketch_finish("sketch").cast("double")
                    .alias("approx_unique_users"))
            .orderBy("lesson_id"))


def unique_viewers_sketch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "mart_unique_viewers_sketch")
    write_loads(viewer_sketches(table(spark, tables_dir, "lesson_views")), path, "backfill")
    return read_viewer_sketches(spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# Snapshot marts, rebuilt whole.

def inactive_users(learners: DataFrame, enrollments: DataFrame, views: DataFrame) -> DataFrame:
    """Learners with no view at all and their number of distinct enrolled courses."""
    viewers = views.select("user_id").distinct()
    never = learners.join(viewers, "user_id", "left_anti")
    courses = (enrollments.select("user_id", "course_id").distinct()
               .groupBy("user_id").agg(F.count("course_id").alias("n")))
    return (never.join(courses, "user_id", "left")
            .select("user_id", "name", "email", "age",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("registered_courses_count"),
                    "registration_date"))


def inactive_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "mart_inactive_users")
    snap = inactive_users(table(spark, tables_dir, "learners"),
                          table(spark, tables_dir, "enrollments"),
                          table(spark, tables_dir, "lesson_views"))
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(F.desc("registered_courses_count"), "user_id")


def course_completion(enrollments: DataFrame, learners: DataFrame, courses: DataFrame,
                      lessons: DataFrame, views: DataFrame) -> DataFrame:
    """Per distinct enrollment of known learners and courses: lessons, viewed lessons, rate.

    Every input is aggregated to its key before joining (aggregate, then join).
    """
    pairs = enrollments.select("user_id", "course_id").distinct()
    total = (lessons.where(F.col("course_id").isNotNull())
             .groupBy("course_id").agg(F.count_distinct("lesson_id").alias("lessons_in_course")))
    seen = (views.where(F.col("course_id").isNotNull())
            .select("user_id", "course_id", "lesson_id").distinct()
            .groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("lessons_viewed")))
    out = (pairs
           .join(learners.select("user_id", F.col("name").alias("user_name")), "user_id")
           .join(courses.select("course_id", F.col("title").alias("course_title")), "course_id")
           .join(total, "course_id", "left")
           .join(seen, ["user_id", "course_id"], "left")
           .withColumn("lessons_viewed", F.coalesce("lessons_viewed", F.lit(0)).cast("bigint"))
           .withColumn("lessons_in_course", F.col("lessons_in_course").cast("bigint")))
    rate = round_half_even(F.try_divide(F.col("lessons_viewed").cast("double"),
                                        F.col("lessons_in_course").cast("double")), 2)
    return out.select("user_id", "user_name", "course_id", "course_title", "lessons_in_course",
                      "lessons_viewed", rate.alias("completion_rate"))


def course_completion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "mart_course_completion")
    snap = course_completion(*(table(spark, tables_dir, t) for t in
                               ("enrollments", "learners", "courses", "lessons", "lesson_views")))
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("course_id", "user_id")


def refresh_course_completion(spark: SparkSession, path: str, enrollments: DataFrame, learners: DataFrame, courses: DataFrame,
                              lessons: DataFrame, views: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Bring the course-completion mart below ``path`` up to the moment ``until`` and return it.

    New are the enrollments and views since the moment that the last run reached.  Only the rows
    of learners named in them are rebuilt, from all their rows; without new rows the mart stays
    as it is.  Without ``until`` everything is taken in.
    """
    mart, reached = tables.read_current(spark, f"{path}/mart"), tables.read_current(spark, f"{path}/reached")
    since = reached.first()["until"] if reached else None
    times = ((enrollments, "enrolled_at"), (views, "load_dttm"))
    if until is None:
        ends = [df.agg(F.max(at)).first()[0] for df, at in times]
        until = max((e for e in ends if e), default=dt.datetime(1970, 1, 1)) + dt.timedelta(microseconds=1)
    seen = [df.where(F.col(at) < F.lit(until)) for df, at in times]
    new = [df if since is None else df.where(F.col(at) >= F.lit(since)) for df, (_, at) in zip(seen, times, strict=True)]
    named = new[0].select("user_id").union(new[1].select("user_id")).distinct()
    if mart is None or not named.isEmpty():
        theirs = [df.join(named, "user_id", "left_semi") for df in seen]
        rebuilt = course_completion(theirs[0], learners.join(named, "user_id", "left_semi"), courses, lessons, theirs[1])
        merged = rebuilt if mart is None else mart.join(named, "user_id", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)
        tables.write_version(merged, f"{path}/mart")
    tables.write_version(spark.createDataFrame([(until,)], "until timestamp_ntz"), f"{path}/reached")
    return tables.read_current(spark, f"{path}/mart")


def course_completion_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart after a run over the first months and a run over the rest."""
    path = workspace(spark, "mart_course_completion_incremental")
    inputs = [table(spark, tables_dir, t) for t in ("enrollments", "learners", "courses", "lessons", "lesson_views")]
    refresh_course_completion(spark, path, *inputs, until=dt.datetime(2024, 5, 1))
    return refresh_course_completion(spark, path, *inputs)
