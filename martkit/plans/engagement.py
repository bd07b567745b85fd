"""Engagement marts: watch-time quantiles from mergeable sketches, and a roll-up with subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.dedup import MART_VIEW_COLUMNS, first_delivery
from martkit.plans.warehouse import load_counting_once
from martkit.session import table, workspace

#: Size of a quantile sketch.  Its rank error is about 0.1%, and up to so many values it is exact.
SKETCH_K = 4096
SKETCHES = "lesson_id bigint, n bigint, sketch binary, load_id string"


def watch_time_sketches(views: DataFrame) -> DataFrame:
    """State rows of one load: a quantile sketch of the watch seconds of each lesson, and their number."""
    seconds = F.col("watch_seconds").cast("bigint")
    return views.groupBy("lesson_id").agg(F.count(seconds).alias("n"), F.kll_sketch_agg_bigint(seconds, SKETCH_K).alias("sketch"))


def read_watch_time_quantiles(states: DataFrame) -> DataFrame:
    """Median and 90th percentile of watch time per lesson, null where no view has one."""
    merged = states.groupBy("lesson_id").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("sketch")), SKETCH_K).alias("sketch"))
    at = {name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).cast("double") for name, rank in (("p50", 0.5), ("p90", 0.9))}
    return merged.select("lesson_id", "n", *[c.alias(name) for name, c in at.items()])


def load_watch_time(spark: SparkSession, path: str, views: DataFrame, load_id: str) -> DataFrame:
    """Add one load of views to the quantile mart under ``path`` and read the mart.

    Views that other loads have counted are left out, and a repeated load replaces its own rows.
    """
    load_counting_once(spark, path, views, load_id, watch_time_sketches)
    return read_watch_time_quantiles(spark.read.schema(SKETCHES).parquet(f"{path}/states"))


def watch_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the views in two parts, by load time, and read the quantiles."""
    path, views = workspace(spark, "mart_watch_time_quantiles"), table(spark, tables_dir, "lesson_views")
    late = F.col("load_dttm") >= F.lit(dt.datetime(2024, 4, 1))
    load_watch_time(spark, path, views.where(~late), "first-quarter")
    return load_watch_time(spark, path, views.where(late), "later")


ENGAGEMENT_ROLLUP_SQL = r"""
WITH f AS (SELECT * FROM lesson_views QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY load_dttm) = 1),
v AS (SELECT date_trunc('month', viewed_at)::DATE AS month, category, f.course_id, user_id, watch_seconds
      FROM f LEFT JOIN courses ON courses.course_id = f.course_id),
g AS (SELECT 'total' AS level, NULL::DATE AS month, NULL::VARCHAR AS category, NULL::BIGINT AS course_id, user_id, watch_seconds FROM v
      UNION ALL SELECT 'month', month, NULL, NULL, user_id, watch_seconds FROM v
      UNION ALL SELECT 'category', month, category, NULL, user_id, watch_seconds FROM v
      UNION ALL SELECT 'course', month, category, course_id, user_id, watch_seconds FROM v)
SELECT level, month, category, course_id, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS viewers,
  coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds
FROM g GROUP BY level, month, category, course_id
"""

#: What the roll-up groups by on each level.
LEVELS = {"total": [], "month": ["month"], "category": ["month", "category"], "course": ["month", "category", "course_id"]}


def engagement_rollup(views: DataFrame, courses: DataFrame) -> DataFrame:
    """Views, viewers and watch time by month, category and course, with subtotals on every level.

    Views are first summed up for each learner, month and course.  A learner counts on each level in
    the first of these rows that falls into a group, so that viewers add up like views and only the
    sums of each month and course, few rows, are rolled up.
    """
    first = first_delivery(views, same=MART_VIEW_COLUMNS).withColumn("month", F.trunc("viewed_at", "month"))
    seen = first.groupBy("month", "course_id", "user_id").agg(F.count("*").alias("views"), F.sum("watch_seconds").alias("watch_seconds"))
    seen = seen.join(courses.select("course_id", "category"), "course_id", "left")
    before = F.lag(F.struct("month", "category")).over(Window.partitionBy("user_id").orderBy("month", "category"))
    seen = seen.withColumn("before", before)
    same_month = F.col("before").isNotNull() & F.col("before.month").eqNullSafe(F.col("month"))
    counts = {"total": F.col("before").isNull(), "month": ~same_month,
              "category": ~(same_month & F.col("before.category").eqNullSafe(F.col("category"))), "course": F.lit(True)}
    keys = LEVELS["course"]
    sums = seen.groupBy(*keys).agg(F.sum("views").alias("views"), F.sum("watch_seconds").alias("watch_seconds"),
                                   *[F.count_if(new).alias(f"{name}_viewers") for name, new in counts.items()])
    each = sums.groupingSets(list(LEVELS.values()), *keys).agg(
        F.grouping_id().alias("set"), *[F.sum(c).alias(c) for c in sums.columns if c not in keys])
    # The grouping id has a bit for each column that a level leaves out.
    at = {name: F.col("set") == sum(2 ** (2 - n) for n, k in enumerate(keys) if k not in by) for name, by in LEVELS.items()}
    return each.select(
        F.coalesce(*[F.when(here, name) for name, here in at.items()]).alias("level"), *keys, F.col("views").cast("bigint").alias("views"),
        F.coalesce(*[F.when(here, F.col(f"{name}_viewers")) for name, here in at.items()]).alias("viewers"),
        F.coalesce(F.col("watch_seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"))


def engagement_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the roll-up and read it back."""
    path = workspace(spark, "mart_engagement_rollup")
    rows = engagement_rollup(table(spark, tables_dir, "lesson_views"), table(spark, tables_dir, "courses"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
