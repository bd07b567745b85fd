"""Analytical reports over the lesson-view fact and its dimensions.

Each ``*_job(spark, tables_dir)`` reads the tables it needs and returns a DataFrame.  Views are
distinct ``view_id`` values: re-delivered rows repeat the view's columns, so a ``distinct`` over
``view_id`` and the needed view columns (a hash aggregate with map-side combine) removes them.
Aggregations happen before joins, and windows are partitioned only by small derived keys
(course, lesson) whose rows are per-lesson aggregates, never raw facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import months_between_boundaries, week_start_sunday
from martkit.plans.orders import normalized_status
from martkit.session import table

# ---------------------------------------------------------------------------------------------
# SQL (DuckDB) stating what each report returns; tests compare the jobs with it.

LESSON_RANK_IN_COURSE_SQL = """
WITH v AS (SELECT course_id, lesson_id, count(DISTINCT view_id)::BIGINT AS views
           FROM lesson_views WHERE course_id IS NOT NULL GROUP BY course_id, lesson_id)
SELECT course_id, lesson_id, views,
  row_number() OVER (PARTITION BY course_id ORDER BY views DESC, lesson_id)::INT AS row_num,
  rank() OVER (PARTITION BY course_id ORDER BY views DESC)::INT AS rnk,
  dense_rank() OVER (PARTITION BY course_id ORDER BY views DESC)::INT AS dense_rnk
FROM v
"""

LESSON_NAVIGATION_SQL = """
SELECT lesson_id, course_id,
  lag(lesson_id) OVER w AS prev_lesson_id, lead(lesson_id) OVER w AS next_lesson_id,
  first_value(lesson_id) OVER wf AS first_lesson_id,
  nth_value(lesson_id, 2) OVER wf AS second_lesson_id,
  last_value(lesson_id) OVER wf AS last_lesson_id
FROM lessons WHERE course_id IS NOT NULL
WINDOW w AS (PARTITION BY course_id ORDER BY position, lesson_id),
       wf AS (PARTITION BY course_id ORDER BY position, lesson_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

LAST_LESSON_PER_USER_SQL = """
SELECT user_id, arg_min(lesson_id, (viewed_at, view_id)) AS first_lesson_id,
       arg_max(lesson_id, (viewed_at, view_id)) AS last_lesson_id,
       min(viewed_at) AS first_view_at, max(viewed_at) AS last_view_at
FROM lesson_views GROUP BY user_id
"""

WATCH_TIME_QUANTILES_SQL = """
WITH v AS (SELECT DISTINCT view_id, lesson_id, watch_seconds FROM lesson_views)
SELECT lesson_id, count(watch_seconds)::BIGINT AS n,
       quantile_cont(watch_seconds, 0.5) AS median, quantile_cont(watch_seconds, 0.9) AS p90
FROM v GROUP BY lesson_id
"""

LEARNER_COURSE_LISTS_SQL = """
SELECT user_id, list_sort(list(course_id)) AS course_ids,
       list_sort(list(DISTINCT course_id)) AS distinct_course_ids
FROM enrollments GROUP BY user_id
"""

DAILY_ACTIVE_LEARNERS_SQL = """
SELECT view_date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT view_id)::BIGINT AS views, count(DISTINCT lesson_id)::BIGINT AS lessons
FROM lesson_views GROUP BY view_date
"""

TOP_LESSONS_PER_COURSE_SQL = """
WITH v AS (SELECT course_id, lesson_id, count(DISTINCT view_id)::BIGINT AS views
           FROM lesson_views WHERE course_id IS NOT NULL GROUP BY course_id, lesson_id),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY views DESC, lesson_id)::INT AS rank
      FROM v)
SELECT r.course_id, r.rank, r.lesson_id, l.title AS lesson_title, r.views
FROM r LEFT JOIN lessons l ON l.lesson_id = r.lesson_id WHERE r.rank <= 3
"""

COURSE_ENGAGEMENT_REPORT_SQL = """
SELECT c.course_id, c.title,
  (SELECT count(*) FROM lessons l WHERE l.course_id = c.course_id)::BIGINT AS lessons,
  (SELECT count(DISTINCT e.user_id) FROM enrollments e WHERE e.course_id = c.course_id)::BIGINT
      AS enrolled_users,
  (SELECT count(DISTINCT v.user_id) FROM lesson_views v WHERE v.course_id = c.course_id)::BIGINT
      AS viewers,
  (SELECT count(DISTINCT v.view_id) FROM lesson_views v WHERE v.course_id = c.course_id)::BIGINT
      AS views
FROM courses c
"""

COHORT_RETENTION_SQL = """
WITH l AS (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month
           FROM learners),
a AS (SELECT DISTINCT user_id, date_trunc('month', viewed_at)::DATE AS m FROM lesson_views),
j AS (SELECT l.cohort_month, l.user_id,
             ((year(a.m) * 12 + month(a.m)) - (year(l.cohort_month) * 12 + month(l.cohort_month)))::INT
             AS months_since
      FROM l JOIN a ON a.user_id = l.user_id),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM l GROUP BY cohort_month)
SELECT j.cohort_month, j.months_since, count(DISTINCT j.user_id)::BIGINT AS active_users,
       s.cohort_size
FROM j JOIN s USING (cohort_month) WHERE j.months_since >= 0
GROUP BY j.cohort_month, j.months_since, s.cohort_size
"""

LEARNER_360_SQL = r"""
WITH o AS (SELECT order_id, user_id, amount,
             row_number() OVER (PARTITION BY order_id, user_id ORDER BY updated_at DESC NULLS LAST,
                 status DESC NULLS LAST, amount DESC NULLS LAST) AS rn,
             lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
           FROM shop_orders),
paid AS (SELECT user_id, sum(amount) AS amt FROM o WHERE rn = 1 AND st = 'paid' GROUP BY user_id)
SELECT l.user_id, l.name,
  (SELECT count(DISTINCT course_id) FROM enrollments e WHERE e.user_id = l.user_id)::BIGINT AS courses,
  (SELECT count(DISTINCT view_id) FROM lesson_views v WHERE v.user_id = l.user_id)::BIGINT AS views,
  (SELECT max(viewed_at) FROM lesson_views v WHERE v.user_id = l.user_id) AS last_view_at,
  (SELECT count(DISTINCT order_id) FROM shop_orders s WHERE s.user_id = l.user_id)::BIGINT AS orders,
  coalesce((SELECT amt FROM paid p WHERE p.user_id = l.user_id), 0)::BIGINT AS paid_amount,
  (SELECT count(DISTINCT event_id) FROM activity_log a WHERE a.user_id = l.user_id)::BIGINT AS events
FROM learners l
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH v AS (SELECT view_id, view_date, min(viewed_at) AS viewed_at, min(load_dttm) AS first_load,
                  count(*) AS n
           FROM lesson_views GROUP BY view_id, view_date),
b AS (SELECT *, CASE WHEN first_load - viewed_at < INTERVAL 1 HOUR THEN 'lt_1h'
                     WHEN first_load - viewed_at < INTERVAL 1 DAY THEN '1h_1d'
                     WHEN first_load - viewed_at < INTERVAL 7 DAY THEN '1d_7d'
                     ELSE 'ge_7d' END AS bucket FROM v)
SELECT view_date, bucket, count(*)::BIGINT AS views, sum(n - 1)::BIGINT AS redeliveries
FROM b GROUP BY view_date, bucket
"""

WEEKLY_VIEWS_SUNDAY_SQL = """
SELECT (view_date - CAST(dayofweek(view_date) AS INTEGER))::DATE AS week_start, course_id,
       count(DISTINCT view_id)::BIGINT AS views
FROM lesson_views GROUP BY ALL
"""

DAYS_TO_FIRST_VIEW_SQL = """
WITH f AS (SELECT user_id, min(viewed_at) AS first_view_at FROM lesson_views GROUP BY user_id)
SELECT l.user_id, l.registration_date, f.first_view_at,
       (f.first_view_at::DATE - l.registration_date)::INT AS days_to_first_view,
       ((year(f.first_view_at) * 12 + month(f.first_view_at))
        - (year(l.registration_date) * 12 + month(l.registration_date)))::INT AS months_to_first_view
FROM learners l JOIN f ON f.user_id = l.user_id
"""

DUPLICATE_VIEW_IDS_SQL = """
WITH c AS (SELECT view_id, count(*) AS n FROM lesson_views GROUP BY view_id HAVING count(*) > 1)
SELECT view_id, g.occurrence::INT AS occurrence
FROM c, LATERAL (SELECT unnest(range(2, n + 1)) AS occurrence) g
"""

MOVING_LESSON_VIEWS_SQL = """
WITH d AS (SELECT lesson_id, view_date, count(DISTINCT view_id) AS v
           FROM lesson_views GROUP BY lesson_id, view_date),
w AS (SELECT lesson_id, view_date AS window_end,
        first_value(view_date) OVER fr AS window_start, sum(v) OVER fr AS s,
        count(*) OVER fr AS k
      FROM d WINDOW fr AS (PARTITION BY lesson_id ORDER BY view_date
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT lesson_id, window_start, window_end, s::BIGINT AS views_sum, s / 7.0 AS views_avg
FROM w WHERE k = 7
"""


# ---------------------------------------------------------------------------------------------
# Operators.

def views_per_course_lesson(views: DataFrame) -> DataFrame:
    """Distinct views per recorded (course_id, lesson_id); null courses are left out."""
    return (views.where(F.col("course_id").isNotNull())
            .select("course_id", "lesson_id", "view_id").distinct()
            .groupBy("course_id", "lesson_id").agg(F.count(F.lit(1)).alias("views")))


def rank_lessons_in_course(per_lesson: DataFrame) -> DataFrame:
    """row_number, rank and dense_rank of lessons by views within each course.

    The window runs over per-lesson aggregates (one row per lesson), not over raw views.
    """
    w = Window.partitionBy("course_id").orderBy(F.desc("views"), "lesson_id")
    wr = Window.partitionBy("course_id").orderBy(F.desc("views"))
    return per_lesson.select(
        "course_id", "lesson_id", "views",
        F.row_number().over(w).alias("row_num"),
        F.rank().over(wr).alias("rnk"),
        F.dense_rank().over(wr).alias("dense_rnk"))


def lesson_rank_in_course_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_lessons_in_course(views_per_course_lesson(table(spark, tables_dir, "lesson_views")))


def top_lessons(per_lesson: DataFrame, lessons: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed lessons per course (ties by lesson id) with their titles."""
    w = Window.partitionBy("course_id").orderBy(F.desc("views"), "lesson_id")
    ranked = per_lesson.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(lessons.select("lesson_id", F.col("title").alias("lesson_title")),
                        "lesson_id", "left")
            .select("course_id", "rank", "lesson_id", "lesson_title", "views"))


def top_lessons_per_course_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_lesson = views_per_course_lesson(table(spark, tables_dir, "lesson_views"))
    return top_lessons(per_lesson, table(spark, tables_dir, "lessons"))


def lesson_navigation(lessons: DataFrame) -> DataFrame:
    """Previous/next lesson and first, second and last lesson of the course, in course order."""
    w = Window.partitionBy("course_id").orderBy("position", "lesson_id")
    wf = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (lessons.where(F.col("course_id").isNotNull())
            .select("lesson_id", "course_id",
                    F.lag("lesson_id").over(w).alias("prev_lesson_id"),
                    F.lead("lesson_id").over(w).alias("next_lesson_id"),
                    F.first("lesson_id").over(wf).alias("first_lesson_id"),
                    F.nth_value("lesson_id", 2).over(wf).alias("second_lesson_id"),
                    F.last("lesson_id").over(wf).alias("last_lesson_id")))


def lesson_navigation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lesson_navigation(table(spark, tables_dir, "lessons"))


def first_and_last_lesson(views: DataFrame) -> DataFrame:
    """Per learner, the lesson of the earliest and latest view by (viewed_at, view_id)."""
    first = F.min(F.struct("viewed_at", "view_id", "lesson_id"))
    last = F.max(F.struct("viewed_at", "view_id", "lesson_id"))
    return (views.groupBy("user_id").agg(first.alias("f"), last.alias("l"))
            .select("user_id", F.col("f.lesson_id").alias("first_lesson_id"),
                    F.col("l.lesson_id").alias("last_lesson_id"),
                    F.col("f.viewed_at").alias("first_view_at"),
                    F.col("l.viewed_at").alias("last_view_at")))


def last_lesson_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_and_last_lesson(table(spark, tables_dir, "lesson_views"))


def watch_time_quantiles(views: DataFrame) -> DataFrame:
    """Exact median and p90 of watch time per lesson (linear interpolation at p * (n - 1)).

    ``percentile`` keeps a value -> count map per group, so its state is bounded by the
    number of distinct watch times, not by the number of views of a hot lesson.
    """
    v = views.select("view_id", "lesson_id", "watch_seconds").distinct()
    return (v.groupBy("lesson_id")
            .agg(F.count("watch_seconds").alias("n"),
                 F.percentile(F.col("watch_seconds").cast("double"), F.array(F.lit(0.5), F.lit(0.9)))
                 .alias("q"))
            .select("lesson_id", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def watch_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch_time_quantiles(table(spark, tables_dir, "lesson_views"))


def approx_watch_quantiles(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 per lesson; rank error at most ``1 / accuracy`` of n."""
    v = views.select("view_id", "lesson_id", "watch_seconds").distinct()
    return (v.groupBy("lesson_id")
            .agg(F.count("watch_seconds").alias("n"),
                 F.percentile_approx(F.col("watch_seconds").cast("double"), [0.5, 0.9], accuracy)
                 .alias("q"))
            .select("lesson_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_watch_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_watch_quantiles(table(spark, tables_dir, "lesson_views"))


def approx_distinct(df: DataFrame, key: str, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ``value`` per ``key`` with an HLL sketch (relative error ~0.8%)."""
    return (df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
                                .cast("double").alias(out)))


def approx_lesson_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct(table(spark, tables_dir, "lesson_views"), "lesson_id", "user_id",
                           "approx_viewers")


def approx_daily_active_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct(table(spark, tables_dir, "lesson_views"), "view_date", "user_id",
                           "approx_active_users")


def learner_course_lists(enrollments: DataFrame) -> DataFrame:
    """Per learner, the sorted course ids with repeats and the sorted distinct course ids."""
    return (enrollments.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("course_id")).alias("course_ids"),
                 F.array_sort(F.collect_set("course_id")).alias("distinct_course_ids")))


def learner_course_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learner_course_lists(table(spark, tables_dir, "enrollments"))


def daily_active_learners(views: DataFrame) -> DataFrame:
    """Per view date: distinct learners, distinct views and distinct lessons."""
    return (views.groupBy("view_date")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count_distinct("view_id").alias("views"),
                 F.count_distinct("lesson_id").alias("lessons")))


def daily_active_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_learners(table(spark, tables_dir, "lesson_views"))


def course_engagement(courses: DataFrame, lessons: DataFrame, enrollments: DataFrame,
                      views: DataFrame) -> DataFrame:
    """Per catalogue course: lessons, enrolled learners, viewing learners and views."""
    n_lessons = lessons.groupBy("course_id").agg(F.count(F.lit(1)).alias("lessons"))
    enrolled = (enrollments.groupBy("course_id")
                .agg(F.count_distinct("user_id").alias("enrolled_users")))
    watched = (views.where(F.col("course_id").isNotNull())
               .groupBy("course_id")
               .agg(F.count_distinct("user_id").alias("viewers"),
                    F.count_distinct("view_id").alias("views")))
    out = (courses.select("course_id", "title")
           .join(n_lessons, "course_id", "left")
           .join(enrolled, "course_id", "left")
           .join(watched, "course_id", "left"))
    return out.select("course_id", "title",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("lessons", "enrolled_users", "viewers", "views")])


def course_engagement_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_engagement(*(table(spark, tables_dir, t) for t in
                               ("courses", "lessons", "enrollments", "lesson_views")))


def cohort_retention(learners: DataFrame, views: DataFrame) -> DataFrame:
    """Monthly registration cohorts and their active learners per month since registration."""
    cohort = learners.select("user_id", F.trunc("registration_date", "month").alias("cohort_month"))
    active = views.select("user_id", F.trunc(F.to_date("viewed_at"), "month").alias("m")).distinct()
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohort, "user_id")
            .withColumn("months_since", months_between_boundaries("cohort_month", "m"))
            .where(F.col("months_since") >= 0)
            .groupBy("cohort_month", "months_since")
            .agg(F.count_distinct("user_id").alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_users",
                    F.col("cohort_size").cast("bigint").alias("cohort_size")))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(table(spark, tables_dir, "learners"),
                            table(spark, tables_dir, "lesson_views"))


def learner_360(learners: DataFrame, enrollments: DataFrame, views: DataFrame,
                orders: DataFrame, events: DataFrame) -> DataFrame:
    """One profile row per learner; every source is aggregated per user before the joins."""
    courses = enrollments.groupBy("user_id").agg(F.count_distinct("course_id").alias("courses"))
    watched = (views.groupBy("user_id")
               .agg(F.count_distinct("view_id").alias("views"),
                    F.max("viewed_at").alias("last_view_at")))
    n_orders = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    latest = (orders.groupBy("order_id", "user_id")
              .agg(F.max(F.struct("updated_at", "status", "amount")).alias("l"))
              .where(normalized_status("l.status") == "paid")
              .groupBy("user_id").agg(F.sum("l.amount").alias("paid_amount")))
    n_events = events.groupBy("user_id").agg(F.count_distinct("event_id").alias("events"))
    out = (learners.select("user_id", "name")
           .join(courses, "user_id", "left").join(watched, "user_id", "left")
           .join(n_orders, "user_id", "left").join(latest, "user_id", "left")
           .join(n_events, "user_id", "left"))
    def zero(c: str):
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    return out.select("user_id", "name", zero("courses"), zero("views"), "last_view_at",
                      zero("orders"), zero("paid_amount"), zero("events"))


def learner_360_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learner_360(*(table(spark, tables_dir, t) for t in
                         ("learners", "enrollments", "lesson_views", "shop_orders", "activity_log")))


def late_arrivals(views: DataFrame) -> DataFrame:
    """Views per view date and lateness bucket (first load minus view time) and re-deliveries."""
    per_view = (views.groupBy("view_id", "view_date", "viewed_at")
                .agg(F.min("load_dttm").alias("first_load"), F.count(F.lit(1)).alias("n")))
    micros = F.unix_micros(F.col("first_load").cast("timestamp")) - \
        F.unix_micros(F.col("viewed_at").cast("timestamp"))
    hour = 3600 * 1_000_000
    bucket = (F.when(micros < hour, "lt_1h").when(micros < 24 * hour, "1h_1d")
              .when(micros < 7 * 24 * hour, "1d_7d").otherwise("ge_7d"))
    return (per_view.withColumn("bucket", bucket)
            .groupBy("view_date", "bucket")
            .agg(F.count(F.lit(1)).alias("views"), F.sum(F.col("n") - 1).cast("bigint")
                 .alias("redeliveries")))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(table(spark, tables_dir, "lesson_views"))


def weekly_views(views: DataFrame) -> DataFrame:
    """Distinct views per (Sunday-started week, recorded course); null course is a group."""
    return (views.withColumn("week_start", week_start_sunday("view_date"))
            .groupBy("week_start", "course_id")
            .agg(F.count_distinct("view_id").alias("views")))


def weekly_views_sunday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_views(table(spark, tables_dir, "lesson_views"))


def days_to_first_view(learners: DataFrame, views: DataFrame) -> DataFrame:
    """Days and calendar months from registration to the first lesson view."""
    first = views.groupBy("user_id").agg(F.min("viewed_at").alias("first_view_at"))
    return (learners.select("user_id", "registration_date").join(first, "user_id")
            .select("user_id", "registration_date", "first_view_at",
                    F.datediff(F.to_date("first_view_at"), "registration_date")
                    .alias("days_to_first_view"),
                    months_between_boundaries("registration_date", F.to_date("first_view_at"))
                    .alias("months_to_first_view")))


def days_to_first_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_first_view(table(spark, tables_dir, "learners"),
                              table(spark, tables_dir, "lesson_views"))


def duplicate_occurrences(df: DataFrame, key: str = "view_id") -> DataFrame:
    """Every occurrence after the first of a repeated key, numbered 2..n.

    Rows are counted per key (a hash aggregate), then ``sequence`` re-expands only the
    extra occurrences, so a key repeated many times never sits in one window partition.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(key, F.explode(F.sequence(F.lit(2), F.col("n").cast("int")))
                    .alias("occurrence")))


def duplicate_view_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_occurrences(table(spark, tables_dir, "lesson_views"))


def moving_window(daily: DataFrame, key: str, order: str, value: str, n: int) -> DataFrame:
    """Sum and average of ``value`` over windows of ``n`` consecutive rows per key, full only.

    Rows are one per (key, day), so a window partition holds at most the number of days.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(1 - n, 0)
    return (daily.select(key, F.first(order).over(w).alias("window_start"),
                         F.col(order).alias("window_end"),
                         F.sum(value).over(w).alias("views_sum"),
                         F.count(F.lit(1)).over(w).alias("_k"))
            .where(F.col("_k") == n)
            .select(key, "window_start", "window_end",
                    F.col("views_sum").cast("bigint").alias("views_sum"),
                    (F.col("views_sum") / F.lit(float(n))).alias("views_avg")))


def moving_lesson_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = (table(spark, tables_dir, "lesson_views")
             .select("view_id", "lesson_id", "view_date").distinct()
             .groupBy("lesson_id", "view_date").agg(F.count(F.lit(1)).alias("total_views")))
    return moving_window(daily, "lesson_id", "view_date", "total_views", 7)


COURSE_DROPOFF_SQL = """
WITH l AS (SELECT course_id, lesson_id, row_number() OVER (PARTITION BY course_id ORDER BY position, lesson_id) AS lesson_no
           FROM lessons WHERE course_id IS NOT NULL),
v AS (SELECT DISTINCT l.course_id, l.lesson_no, v.user_id FROM lesson_views v JOIN l ON l.lesson_id = v.lesson_id),
f AS (SELECT course_id, user_id, max(lesson_no) AS furthest FROM v GROUP BY course_id, user_id)
SELECT l.course_id, l.lesson_no::INT AS lesson_no, l.lesson_id,
  (SELECT count(*) FROM v WHERE v.course_id = l.course_id AND v.lesson_no = l.lesson_no) AS viewers,
  (SELECT count(*) FROM f WHERE f.course_id = l.course_id AND f.furthest >= l.lesson_no) AS reached,
  (SELECT count(*) FROM f WHERE f.course_id = l.course_id AND f.furthest = l.lesson_no) AS stopped
FROM l
"""

#: Columns that name a row of a dimension: table, column, dimension.
REFERENCES = (
    ("lessons", "course_id", "courses"), ("enrollments", "course_id", "courses"), ("lesson_views", "course_id", "courses"),
    ("lesson_views", "lesson_id", "lessons"), ("enrollments", "user_id", "learners"), ("lesson_views", "user_id", "learners"),
    ("shop_orders", "user_id", "learners"), ("activity_log", "user_id", "learners"))

MISSING_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS missing_id, count(*) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {d}) GROUP BY {c}" for t, c, d in REFERENCES)


def course_dropoff(lessons: DataFrame, views: DataFrame) -> DataFrame:
    """Per lesson in course order: who viewed it, who got that far, and who went no further.

    A learner's furthest lesson is the last one in course order that they viewed at any time.
    Views are folded to one row per lesson and learner first; windows run over lessons only.
    """
    in_order = Window.partitionBy("course_id").orderBy("position", "lesson_id")
    catalogue = (lessons.where(F.col("course_id").isNotNull())
                 .select("course_id", F.row_number().over(in_order).alias("lesson_no"), "lesson_id"))
    pairs = views.select("lesson_id", "user_id").distinct().join(catalogue, "lesson_id")
    viewers = pairs.groupBy("lesson_id").agg(F.count("user_id").alias("viewers"))
    furthest = pairs.groupBy("course_id", "user_id").agg(F.max("lesson_no").alias("lesson_no"))
    stopped = furthest.groupBy("course_id", "lesson_no").agg(F.count(F.lit(1)).alias("stopped"))
    onwards = Window.partitionBy("course_id").orderBy(F.desc("lesson_no"))
    return (catalogue.join(viewers, "lesson_id", "left").join(stopped, ["course_id", "lesson_no"], "left")
            .fillna(0, ["viewers", "stopped"])
            .select("course_id", "lesson_no", "lesson_id", "viewers", F.sum("stopped").over(onwards).alias("reached"), "stopped"))


def course_dropoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_dropoff(table(spark, tables_dir, "lessons"), table(spark, tables_dir, "lesson_views"))


def missing_dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that a table names but its dimension lacks, with the number of rows naming them.

    Rows are counted per id before the lookup, so a popular id is one row of the join.
    """
    def missing(name: str, column: str, dimension: str) -> DataFrame:
        named = tables[name].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        return named.join(tables[dimension], column, "left_anti").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("missing_id"), "row_count")

    return reduce(DataFrame.unionByName, [missing(*r) for r in REFERENCES])


def missing_dimension_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_dimension_keys({name: table(spark, tables_dir, name) for r in REFERENCES for name in (r[0], r[2])})
