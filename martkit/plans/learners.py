"""Jobs that follow single learners through the warehouse: their attributes at the time of each
view, and the erasure of those who deleted their account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import sequence as seq
from martkit.operators.dedup import first_delivery
from martkit.plans.warehouse import TRACKED, distinct_changes
from martkit.session import table, workspace
from martkit.sources import tables

VIEWS_LEARNER_AS_OF_SQL = """
WITH v AS (SELECT view_id, user_id, lesson_id, viewed_at FROM lesson_views
           QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY load_dttm, batch_id) = 1),
j AS (SELECT v.*, c.op, c.name, c.email, c.age, c.registration_date
      FROM v LEFT JOIN learner_changes c ON c.user_id = v.user_id AND c.changed_at <= v.viewed_at
      QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY c.change_seq DESC NULLS LAST, c.op DESC NULLS LAST,
        c.name DESC NULLS LAST, c.email DESC NULLS LAST, c.age DESC NULLS LAST,
        c.registration_date DESC NULLS LAST) = 1)
SELECT j.view_id, j.user_id, j.lesson_id, j.viewed_at,
  CASE WHEN j.op IS NULL THEN l.name ELSE j.name END AS name,
  CASE WHEN j.op IS NULL THEN l.email ELSE j.email END AS email,
  CASE WHEN j.op IS NULL THEN l.age ELSE j.age END AS age,
  CASE WHEN j.op IS NULL THEN l.registration_date ELSE j.registration_date END AS registration_date,
  CASE WHEN j.op IS NULL THEN l.user_id IS NOT NULL ELSE j.op <> 'delete' END AS learner_known
FROM j LEFT JOIN learners l ON l.user_id = j.user_id
"""

ERASED_TABLES = ("learners", "learner_changes", "enrollments", "lesson_views", "shop_orders", "activity_log", "users_raw")

LEARNER_ERASURE_SQL = """
WITH gone AS (SELECT DISTINCT user_id FROM (
    SELECT * FROM learner_changes QUALIFY rank() OVER (PARTITION BY user_id ORDER BY change_seq DESC) = 1)
  WHERE op = 'delete'),
""" + ",\n".join(f"t_{t} AS (SELECT '{t}' AS table_name, count(*) AS n, count(*) FILTER (WHERE user_id IN (FROM gone)) AS e FROM {t})"
                 for t in ERASED_TABLES[:-1]) + r""",
t_users_raw AS (SELECT 'users_raw' AS table_name, count(*) AS n, count(*) FILTER (
    WHERE regexp_full_match(user_id, '\s*[0-9]+\s*') AND TRY_CAST(trim(user_id, E' \t\n\r\f\v') AS HUGEINT) IN (FROM gone)) AS e
  FROM users_raw)
SELECT table_name, n - e AS kept_rows, e AS erased_rows FROM (
""" + " UNION ALL ".join(f"FROM t_{t}" for t in ERASED_TABLES) + ")"


def learner_as_of(views: DataFrame, learners: DataFrame, changes: DataFrame) -> DataFrame:
    """Each view once, with the learner's attributes as they were when it happened.

    Of the changes up to that moment the one with the highest ``change_seq`` holds; before all
    changes the row in ``learners`` does.  ``learner_known`` is false for deleted and missing
    learners, whose attributes are null.  Views and changes of a learner are put in one time
    line, cut into days, along which the latest change is carried; no view meets every change.
    """
    state = F.struct("change_seq", "op", *TRACKED)
    changed = distinct_changes(changes).select("user_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), state.alias("state"))
    viewed = first_delivery(views, same=["user_id", "lesson_id", "viewed_at"]).select(
        "user_id", F.col("viewed_at").alias("at"), F.lit(1).alias("kind"), "view_id", "lesson_id")
    events = seq.with_time_bucket(changed.unionByName(viewed, allowMissingColumns=True), "at", 86_400)
    known = seq.running(events, "user_id", ["at", "kind"], F.col("state"), "last", "max").where("kind = 1")
    first = learners.select("user_id", F.struct(*TRACKED).alias("first"))
    unchanged = F.col("last").isNull()
    return known.join(first, "user_id", "left").select(
        "view_id", "user_id", "lesson_id", F.col("at").alias("viewed_at"),
        *[F.when(unchanged, F.col(f"first.{c}")).when(F.col("last.op") != "delete", F.col(f"last.{c}")).alias(c) for c in TRACKED],
        F.when(unchanged, F.col("first").isNotNull()).otherwise(F.col("last.op") != "delete").alias("learner_known"))


def views_learner_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learner_as_of(*(table(spark, tables_dir, t) for t in ("lesson_views", "learners", "learner_changes")))


def deleted_learners(changes: DataFrame) -> DataFrame:
    """``user_id`` of the learners whose last change, by ``change_seq``, is a delete."""
    last = F.max(F.struct("change_seq", (F.col("op") == "delete").alias("gone"))).alias("last")
    return changes.groupBy("user_id").agg(last).where("last.gone").select("user_id")


def _learner_id(df: DataFrame) -> Column:
    """The learner of a row as a number; landed text counts if it is one between white space."""
    if df.schema["user_id"].dataType.simpleString() != "string":
        return F.col("user_id")
    return F.regexp_extract("user_id", r"^\s*([0-9]+)\s*\z", 1).try_cast("bigint")


def erase_learners(spark: SparkSession, path: str, warehouse: dict[str, DataFrame], gone: DataFrame) -> DataFrame:
    """Write each table below ``path`` without the rows of the learners ``gone``.

    Returns ``(table_name, kept_rows, erased_rows)``, one row per table.  The counts come from
    the footers of the tables' files.
    """
    counts = []
    for name, rows in warehouse.items():
        kept = rows.withColumn("_learner", _learner_id(rows)).join(gone.select(F.col("user_id").alias("_learner")), "_learner", "left_anti")
        version = tables.write_version(kept.select(rows.columns), f"{path}/{name}")
        n = spark.read.schema(rows.schema).parquet(tables.version_path(f"{path}/{name}", version)).count()
        counts.append((name, n, rows.count() - n))
    return spark.createDataFrame(counts, "table_name string, kept_rows bigint, erased_rows bigint")


def learner_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the learners who deleted their account from all tables that hold their rows."""
    warehouse = {t: table(spark, tables_dir, t) for t in ERASED_TABLES}
    return erase_learners(spark, workspace(spark, "erasure"), warehouse, deleted_learners(warehouse["learner_changes"]))
