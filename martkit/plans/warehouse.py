"""Layered warehouse: raw landing, validation, clean and quarantine staging, core dimensions
and facts, and the load strategies that keep them current.

Loads are pure functions ``(target, changes) -> new target``; the jobs write the result as a
new table version (:mod:`martkit.sources.tables`), so a load can be rerun and a failed run
leaves the previous version in place.  "Latest row per key" is a single aggregation of a
struct ordering key (:func:`martkit.operators.dedup.latest_per_key`), which folds hot keys
map-side instead of sorting a whole key into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import validation
from martkit.operators import sequence as seq
from martkit.operators.dedup import MART_VIEW_COLUMNS, first_delivery, latest_per_key
from martkit.plans.marts import (daily_view_partials, lesson_stat_states, read_lesson_stats,
                                 write_loads)
from martkit.session import table, workspace
from martkit.sources import tables
from martkit.sources.parts import merge_into_parts, read_parts

RAW_COLUMNS = ["user_id", "name", "age", "email", "registration_date", "load_dttm", "batch_id",
               "source_system"]
LINEAGE = ["load_dttm", "batch_id", "source_system"]

VALIDATE_USER_REGEX_SQL = r"""
SELECT *,
  regexp_full_match(user_id, '[0-9]+') AS valid_user,
  regexp_full_match(age, '[0-9]+') AS valid_age,
  email IS NOT NULL AS valid_email,
  regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS valid_date
FROM users_raw
"""

VALIDATE_USER_FLAGS_SQL = r"""
SELECT *,
  coalesce(regexp_full_match(user_id, '[0-9]+'), false) AS valid_user,
  coalesce(regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS HUGEINT) BETWEEN 0 AND 120, false)
      AS valid_age,
  coalesce(email IS NOT NULL AND strpos(email, '@') > 1, false) AS valid_email,
  coalesce(regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_STRPTIME(registration_date, '%Y-%m-%d') IS NOT NULL
      AND strftime(TRY_STRPTIME(registration_date, '%Y-%m-%d'), '%Y-%m-%d') = registration_date
      AND left(registration_date, 4) <> '0000', false) AS valid_date
FROM users_raw
"""

STAGE_USERS_DEDUP_SQL = r"""
WITH f AS (""" + VALIDATE_USER_FLAGS_SQL + r"""),
c AS (SELECT TRY_CAST(user_id AS INTEGER) AS user_id, name, TRY_CAST(age AS INTEGER) AS age, email,
             CAST(registration_date AS DATE) AS registration_date, load_dttm, batch_id, source_system
      FROM f WHERE valid_user AND valid_age AND valid_email AND valid_date
        AND TRY_CAST(user_id AS HUGEINT) <= 2147483647),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_dttm DESC NULLS LAST,
        batch_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
        age DESC NULLS LAST, registration_date DESC NULLS LAST,
        source_system DESC NULLS LAST) AS rn FROM c)
SELECT user_id, name, age, email, registration_date, load_dttm, batch_id, source_system
FROM r WHERE rn = 1
"""

SCD1_LEARNERS_SQL = r"""
WITH ch AS (SELECT DISTINCT change_seq, op, user_id, name, email, age, registration_date
            FROM learner_changes WHERE op IN ('insert', 'update')),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC,
    op DESC, name DESC NULLS LAST, email DESC NULLS LAST, age DESC NULLS LAST,
    registration_date DESC NULLS LAST) = 1)
SELECT coalesce(last.user_id, l.user_id) AS user_id,
  CASE WHEN last.user_id IS NULL THEN l.name ELSE last.name END AS name,
  CASE WHEN last.user_id IS NULL THEN l.email ELSE last.email END AS email,
  CASE WHEN last.user_id IS NULL THEN l.age ELSE last.age END AS age,
  CASE WHEN last.user_id IS NULL THEN l.registration_date ELSE last.registration_date END
      AS registration_date,
  l.country
FROM learners l FULL OUTER JOIN last ON last.user_id = l.user_id
"""

CDC_APPLY_LEARNERS_SQL = r"""
WITH ch AS (SELECT DISTINCT change_seq, op, user_id, name, email, age, registration_date
            FROM learner_changes),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC,
    op DESC, name DESC NULLS LAST, email DESC NULLS LAST, age DESC NULLS LAST,
    registration_date DESC NULLS LAST) = 1)
SELECT coalesce(last.user_id, l.user_id) AS user_id,
  CASE WHEN last.user_id IS NULL THEN l.name ELSE last.name END AS name,
  CASE WHEN last.user_id IS NULL THEN l.email ELSE last.email END AS email,
  CASE WHEN last.user_id IS NULL THEN l.age ELSE last.age END AS age,
  CASE WHEN last.user_id IS NULL THEN l.registration_date ELSE last.registration_date END
      AS registration_date,
  l.country
FROM learners l FULL OUTER JOIN last ON last.user_id = l.user_id
WHERE last.op IS DISTINCT FROM 'delete'
"""

FULL_RELOAD_COURSES_SQL = "SELECT course_id, title, category, created_at FROM courses"

FACT_VIEWS_APPEND_SQL = r"""
SELECT view_id, user_id, lesson_id, course_id, viewed_at, view_date, watch_seconds, device,
       batch_id, load_dttm
FROM lesson_views
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY load_dttm, batch_id) = 1
"""

VIEWS_TABLE_LAYOUT_SQL = "SELECT * FROM lesson_views"


# ---------------------------------------------------------------------------------------------
# Validation and staging of landed users.

def validate_user_flags(raw: DataFrame) -> DataFrame:
    """The raw columns plus the four strict flags (never null)."""
    return raw.select(*RAW_COLUMNS).withColumns(validation.strict_user_flags())


def validate_user_regex(raw: DataFrame) -> DataFrame:
    """The raw columns plus the looser pattern flags (null for null input, except email)."""
    return raw.select(*RAW_COLUMNS).withColumns(validation.pattern_user_flags())


INT_MAX = 2147483647


def stage_users(flagged: DataFrame, *keep: str) -> DataFrame:
    """Typed stage rows with ``error_reason`` (null when clean), from rows flagged once, and the columns ``keep``.

    Reasons in order: ``invalid_user_id``, ``user_id_out_of_range`` (beyond int),
    ``invalid_age``, ``invalid_email``, ``invalid_registration_date``.
    """
    uid = F.when(F.col("valid_user"), F.col("user_id").try_cast("decimal(38,0)"))
    in_range = F.coalesce(uid <= INT_MAX, F.lit(False))
    reason = (F.when(~F.col("valid_user"), F.lit("invalid_user_id"))
              .when(~in_range, F.lit("user_id_out_of_range"))
              .when(~F.col("valid_age"), F.lit("invalid_age"))
              .when(~F.col("valid_email"), F.lit("invalid_email"))
              .when(~F.col("valid_date"), F.lit("invalid_registration_date")))
    ok = reason.isNull()
    return flagged.select(
        *[F.col(c).alias(f"{c}_raw") for c in ["user_id", "name", "age", "email", "registration_date"]],
        *LINEAGE,
        F.when(ok, uid.cast("int")).alias("user_id"),
        F.when(ok, F.col("age").try_cast("int")).alias("age"),
        F.when(ok, F.to_date("registration_date", "yyyy-MM-dd")).alias("registration_date"),
        reason.alias("error_reason"), *keep)


def clean_users(staged: DataFrame) -> DataFrame:
    """The typed clean stage rows."""
    return (staged.where(F.col("error_reason").isNull())
            .select("user_id", F.col("name_raw").alias("name"), "age",
                    F.col("email_raw").alias("email"), "registration_date", *LINEAGE))


def quarantined_users(staged: DataFrame) -> DataFrame:
    """Raw values, lineage and the first failed rule of rejected rows."""
    return staged.where(F.col("error_reason").isNotNull()).select(
        "user_id_raw", "name_raw", "age_raw", "email_raw", "registration_date_raw", *LINEAGE,
        "error_reason")


# Latest clean row per user: load time, then batch, then the values themselves.
USER_ORDER = ["load_dttm", "batch_id", "name", "email", "age", "registration_date", "source_system"]


def latest_users(clean: DataFrame) -> DataFrame:
    """One row per user id: the greatest by load time, batch, then values (nulls lowest)."""
    return latest_per_key(clean, "user_id", USER_ORDER).select(
        "user_id", "name", "age", "email", "registration_date", *LINEAGE)


def validate_user_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_user_flags(table(spark, tables_dir, "users_raw"))


def validate_user_regex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_user_regex(table(spark, tables_dir, "users_raw"))


USERS_LAYER_COUNTS_SQL = r"""
WITH f AS (""" + VALIDATE_USER_FLAGS_SQL + r"""),
r AS (SELECT batch_id,
        CASE WHEN NOT valid_user THEN 'invalid_user_id'
             WHEN TRY_CAST(user_id AS HUGEINT) > 2147483647 THEN 'user_id_out_of_range'
             WHEN NOT valid_age THEN 'invalid_age'
             WHEN NOT valid_email THEN 'invalid_email'
             WHEN NOT valid_date THEN 'invalid_registration_date' END AS reason
      FROM f)
SELECT batch_id, count(*)::BIGINT AS raw_rows, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS clean_rows,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS quarantined_rows,
  count(*) FILTER (WHERE reason = 'invalid_user_id')::BIGINT AS invalid_user_id,
  count(*) FILTER (WHERE reason = 'user_id_out_of_range')::BIGINT AS user_id_out_of_range,
  count(*) FILTER (WHERE reason = 'invalid_age')::BIGINT AS invalid_age,
  count(*) FILTER (WHERE reason = 'invalid_email')::BIGINT AS invalid_email,
  count(*) FILTER (WHERE reason = 'invalid_registration_date')::BIGINT AS invalid_registration_date
FROM r GROUP BY batch_id
"""

# Quarantine reasons of landed users, in checking order.
USER_REASONS = ["invalid_user_id", "user_id_out_of_range", "invalid_age", "invalid_email",
                "invalid_registration_date"]


def users_layer_counts(raw: DataFrame) -> DataFrame:
    """Per landed batch: raw rows, clean rows, quarantined rows and their reasons.

    An audit of the staging step: clean plus quarantined rows always equal the raw rows.
    """
    staged = stage_users(validate_user_flags(raw))
    reason = F.col("error_reason")
    return (staged.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_if(reason.isNull()).alias("clean_rows"),
                 F.count_if(reason.isNotNull()).alias("quarantined_rows"),
                 *[F.count_if(reason == r).alias(r) for r in USER_REASONS]))


def users_layer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_layer_counts(table(spark, tables_dir, "users_raw"))


def stage_users_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed clean table and the quarantine table; return all staged rows.

    Rows are flagged once: both tables are written from the staged rows as stored.
    """
    out = workspace(spark, "stage_users")
    staged = stage_users(validate_user_flags(table(spark, tables_dir, "users_raw")))
    staged.write.parquet(f"{out}/stage_users")
    staged = spark.read.schema(staged.schema).parquet(f"{out}/stage_users")
    clean_users(staged).write.parquet(f"{out}/stage_users_clean")
    quarantined_users(staged).write.parquet(f"{out}/stage_users_quarantine")
    return staged


def stage_users_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = stage_users(validate_user_flags(table(spark, tables_dir, "users_raw")))
    return latest_users(clean_users(staged))


# ---------------------------------------------------------------------------------------------
# The users flow: raw -> stage (clean, quarantine) -> core, batch by batch.

LAYERS = ("raw", "stage", "core", "mart")

CLEAN_USERS = ("user_id int, name string, age int, email string, registration_date date, load_dttm timestamp_ntz, "
               "source_system string, batch_id int")


def run_users_flow(spark: SparkSession, root: str, landed: DataFrame,
                   batch_ids: Sequence[int]) -> DataFrame:
    """Load the given batches of landed users through every layer and return the core table.

    Each run lands the batches into ``raw`` (replacing those batch partitions), flags them
    once, writes the typed clean rows and the quarantine rows to ``stage`` (again by batch), and
    updates ``core`` once for each batch: with the latest clean row of each of its users, in a
    partition of its own.  The updates are then folded into a new version of the dimension, and
    :func:`users_after` folds them up to any batch.  Rerunning a batch rewrites the same
    partitions and leaves the dimension unchanged.
    """
    for layer in LAYERS:
        tables.ensure_folder(spark, f"{root}/{layer}")
    batch = landed.where(F.col("batch_id").isin(list(batch_ids))).select(*RAW_COLUMNS)

    def by_batch(df: DataFrame, path: str) -> None:
        (tables.clustered_for(df, ["batch_id"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    by_batch(batch, f"{root}/raw/users")
    raw = spark.read.parquet(f"{root}/raw/users").where(F.col("batch_id").isin(list(batch_ids)))
    staged = stage_users(validate_user_flags(raw)).persist()
    try:
        by_batch(clean_users(staged), f"{root}/stage/users_clean")
        by_batch(quarantined_users(staged), f"{root}/stage/users_quarantine")
    finally:
        staged.unpersist()
    new_clean = (spark.read.schema(clean_users(staged).schema).parquet(f"{root}/stage/users_clean")
                 .where(F.col("batch_id").isin(list(batch_ids))))
    by_batch(latest_per_key(new_clean, ["batch_id", "user_id"], USER_ORDER), f"{root}/core/user_updates")
    updates = spark.read.schema(CLEAN_USERS).parquet(f"{root}/core/user_updates").where(F.col("batch_id").isin(list(batch_ids)))
    core_path = f"{root}/core/dim_users"
    current = tables.read_current(spark, core_path)
    merged = latest_users(updates if current is None else current.unionByName(updates))
    version = tables.write_version(merged, core_path)
    return spark.read.schema(merged.schema).parquet(tables.version_path(core_path, version))


def users_after(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The user dimension as it was after a batch, from the updates up to then."""
    updates = spark.read.schema(CLEAN_USERS).parquet(f"{root}/core/user_updates")
    return latest_users(updates.where(F.col("batch_id") <= batch_id))


def users_warehouse_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch and return the core dimension after the last one."""
    landed = table(spark, tables_dir, "users_raw")
    ids = sorted(r["batch_id"] for r in landed.select("batch_id").distinct().collect())
    return run_users_flow(spark, workspace(spark, "users_warehouse"), landed, ids)


# ---------------------------------------------------------------------------------------------
# Slowly changing dimensions and change data capture.

TRACKED = ["name", "email", "age", "registration_date"]


CHANGE_COLUMNS = ["change_seq", "op", "user_id", *TRACKED, "changed_at"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change: re-deliveries repeat every column but the arrival time."""
    return changes.select(*CHANGE_COLUMNS).distinct()


def last_change(changes: DataFrame, ops: Sequence[str]) -> DataFrame:
    """Per user, the change with the highest ``change_seq`` among ``ops``."""
    c = distinct_changes(changes).where(F.col("op").isin(list(ops)))
    best = F.max(F.struct("change_seq", "op", *TRACKED)).alias("c")
    return (c.groupBy("user_id").agg(best)
            .select("user_id", "c.op", *[F.col(f"c.{t}").alias(t) for t in TRACKED]))


def apply_changes(dim: DataFrame, changes: DataFrame, ops: Sequence[str]) -> DataFrame:
    """Overwrite the tracked attributes of changed users (nulls overwrite), drop users whose
    last change is a delete, add new users (country null); other users stay unchanged."""
    last = last_change(changes, ops).withColumn("_changed", F.lit(True))
    joined = dim.alias("d").join(last.alias("c"), "user_id", "full_outer")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return (joined.where(F.coalesce(F.col("c.op"), F.lit("")) != "delete")
            .select("user_id",
                    *[F.when(changed, F.col(f"c.{t}")).otherwise(F.col(f"d.{t}")).alias(t)
                      for t in TRACKED],
                    F.col("d.country").alias("country")))


def scd1(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 1: inserts and updates overwrite in place; deletes are ignored."""
    return apply_changes(dim, changes, ["insert", "update"])


def cdc_apply(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserts, updates and deletes; the highest ``change_seq`` per user wins."""
    return apply_changes(dim, changes, ["insert", "update", "delete"])


def _changed_learners(spark: SparkSession, tables_dir: str, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store the learners and apply the change feed to the parts that it concerns."""
    path, learners = workspace(spark, "dim_learners"), table(spark, tables_dir, "learners")
    merge_into_parts(learners, path, "user_id", learners.schema, lambda _, rows: rows)
    merge_into_parts(table(spark, tables_dir, "learner_changes"), path, "user_id", learners.schema, apply)
    return read_parts(spark, path, learners.schema)


def scd1_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed_learners(spark, tables_dir, scd1)


def cdc_apply_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed_learners(spark, tables_dir, cdc_apply)


def scd2(dim: DataFrame, changes: DataFrame, start: dt.datetime,
         seq_bucket: int = 4096) -> DataFrame:
    """Type 2 history: validity intervals ``[valid_from, valid_to)`` per user.

    After an insert or update the current values are that change's values, so a change opens
    a version exactly when the previous event is absent, a delete, or has other values
    (null equal to null).  A version closes at the next event that opens a version or
    deletes.  Previous and next events are found per user within ranges of ``change_seq``
    and carried across ranges (:func:`martkit.operators.sequence.neighbours`), so a user with
    a very long change history is not sorted in one task.
    """
    initial = dim.select("user_id", F.lit(-1).cast("bigint").alias("change_seq"),
                         F.lit("insert").alias("op"), *TRACKED,
                         F.lit(start).cast("timestamp_ntz").alias("changed_at"))
    events = (initial.unionByName(distinct_changes(changes)
                                  .select("user_id", "change_seq", "op", *TRACKED, "changed_at"))
              .withColumn(seq.BUCKET, F.floor(F.col("change_seq") / seq_bucket).cast("bigint")))
    order = ["change_seq", "changed_at", "op", *TRACKED]
    prev = seq.neighbours(events, "user_id", order, F.struct("op", *TRACKED), prev="_prev", nxt=None)
    same = F.lit(True)
    for t in TRACKED:
        same = same & F.col(f"_prev.{t}").eqNullSafe(F.col(t))
    is_delete = F.col("op") == "delete"
    prev_op = F.col("_prev.op")
    opens = ~is_delete & (prev_op.isNull() | (prev_op == "delete") | ~same)
    bounds = (prev.withColumn("_opens", opens).where(F.col("_opens") | is_delete)
              .drop("_prev"))
    closed = seq.neighbours(bounds, "user_id", order, F.col("changed_at"), prev=None, nxt="valid_to")
    return (closed.where(F.col("_opens"))
            .select("user_id", *TRACKED, F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def scd2_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "dim_learners_scd2")
    hist = scd2(table(spark, tables_dir, "learners"), table(spark, tables_dir, "learner_changes"),
                dt.datetime(2024, 1, 1))
    v = tables.write_version(hist, path)
    return spark.read.parquet(tables.version_path(path, v))


# ---------------------------------------------------------------------------------------------
# Load strategies.

def load_full(df: DataFrame, path: str) -> None:
    """Empty the target and refill it (overwrite)."""
    df.write.mode("overwrite").parquet(path)


def full_reload_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "dim_courses")
    courses = table(spark, tables_dir, "courses")
    load_full(courses.limit(0), path)
    load_full(courses, path)
    load_full(courses, path)
    return spark.read.parquet(path)


def upsert_into(path: str, delta: DataFrame, key: str | Sequence[str], order: Sequence[str], parts: int = 64) -> None:
    """Upsert into the stored table at ``path``, rewriting only the parts that hold keys of the delta."""
    merge_into_parts(delta, path, key, delta.schema, lambda rows, new: upsert(rows, new, key, order), parts)


def upsert(target: DataFrame, delta: DataFrame, key: str | Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Upsert by ``key``: the latest delta row per key replaces the target row, new keys are
    added, other target rows stay.  Rerunning with the same delta changes nothing."""
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(delta, keys, order).select(*target.columns)
    return target.join(latest.select(*keys), keys, "left_anti").unionByName(latest)


def append_after_high_water_mark(target: DataFrame | None, source: DataFrame,
                                 cursor: str) -> DataFrame:
    """Source rows strictly after the target's largest ``cursor`` (all rows if the target is
    empty).  The maximum is read from the target with one aggregate."""
    if target is None:
        return source
    mark = target.agg(F.max(cursor).alias("m")).first()["m"]
    return source if mark is None else source.where(F.col(cursor) > F.lit(mark))


def append_fact_views(spark: SparkSession, path: str, views: DataFrame) -> None:
    """Append first deliveries of views not yet in the fact, partitioned by ``view_date``.

    Re-deliveries share the view's date, so the existing-key check joins on
    ``(view_date, view_id)`` and reads only the fact partitions of dates in the batch.
    """
    fresh = first_delivery(views)
    if tables.exists(spark, path):
        dates = [r["view_date"] for r in views.select("view_date").distinct().collect()]
        existing = (spark.read.schema(views.select("view_id", "view_date").schema).parquet(path).where(F.col("view_date").isin(dates))
                    .select("view_date", "view_id"))
        fresh = fresh.join(existing, ["view_date", "view_id"], "left_anti")
    rows = fresh.select("view_id", "user_id", "lesson_id", "course_id", "viewed_at", "watch_seconds",
                        "device", "batch_id", "load_dttm", "view_date")
    tables.clustered_for(rows, ["view_date"]).write.mode("append").partitionBy("view_date").parquet(path)


FACT_COLUMNS = ["view_id", "user_id", "lesson_id", "course_id", "viewed_at", "view_date",
                "watch_seconds", "device", "batch_id", "load_dttm"]


def fact_views_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "fact_views")
    views = table(spark, tables_dir, "lesson_views")
    append_fact_views(spark, path, views)
    append_fact_views(spark, path, views)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def write_bucketed(df: DataFrame, path: str, name: str, key: str, sort: Sequence[str],
                   buckets: int) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` and sorted within files by ``sort``.

    Joins and aggregations on ``key`` over the table need no shuffle.  Rows are dealt by bucket
    before the write, in up to eight slices each, so that a hot key is written by several tasks
    and the number of files doesn't grow with the number of tasks.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    dealt = df.repartition(bucket, F.pmod(F.xxhash64(*df.columns), F.lit(8)))
    (dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(*sort)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def views_table_layout_job(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    path = workspace(spark, "fact_views_by_lesson")
    name = "fact_views_by_lesson_" + path.rsplit("-", 1)[-1]
    return write_bucketed(table(spark, tables_dir, "lesson_views"), path, name, "lesson_id",
                          ["lesson_id", "viewed_at"], buckets).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Mart maintenance: partition refresh, backfill with a cutoff, compaction.

def create_daily_views(spark: SparkSession, name: str, path: str, rows: DataFrame) -> None:
    """Create the daily-views mart as a table of the catalogue, partitioned by date, with its files under ``path``."""
    rows.select("lesson_id", "total_views", "view_date").write.option("path", path).partitionBy("view_date").saveAsTable(name)


def refresh_partitions(spark: SparkSession, name: str, path: str, views: DataFrame, dates: Sequence[dt.date]) -> None:
    """Recompute the daily-views mart ``name``, whose files lie under ``path``, for ``dates`` only.

    Partitions of these dates are overwritten, or dropped if the date has no views any more; other
    dates are not touched.
    """
    wanted = F.col("view_date").isin(list(dates))
    fresh = (views.where(wanted).select("view_id", "lesson_id", "view_date").distinct()
             .groupBy("lesson_id", "view_date").agg(F.count(F.lit(1)).alias("total_views")))
    (tables.clustered_for(fresh, ["view_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("view_date").parquet(path))
    present = {r["view_date"] for r in views.where(wanted).select("view_date").distinct().collect()}
    for date in sorted(set(dates)):
        change = "ADD IF NOT EXISTS" if date in present else "DROP IF EXISTS"
        spark.sql(f"ALTER TABLE {name} {change} PARTITION (view_date = DATE '{date.isoformat()}')")
    spark.catalog.refreshTable(name)


def load_counting_once(spark: SparkSession, path: str, views: DataFrame, load_id: str, states: Callable[[DataFrame], DataFrame]) -> None:
    """Add the ``states`` of one load's views to the mart under ``path``, counting each view once.

    A ledger holds the keys of the views that each load has counted, partitioned by load and
    view date.  A load leaves out what others have counted and replaces its own partitions, so
    it can be repeated.
    """
    new = first_delivery(views, same=MART_VIEW_COLUMNS)
    ledger = f"{path}/counted_views"
    if tables.exists(spark, ledger):
        keys = new.select("view_id", "view_date", F.lit("").alias("load_id")).schema
        counted = spark.read.schema(keys).parquet(ledger).where(F.col("load_id") != load_id)
        new = new.join(counted.select("view_date", "view_id"), ["view_date", "view_id"], "left_anti")
    write_loads(states(new), f"{path}/states", load_id)
    rows = new.select("view_id", "view_date", F.lit(load_id).alias("load_id"))
    (tables.clustered_for(rows, ["view_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id", "view_date").parquet(ledger))


def backfill_then_incremental(spark: SparkSession, path: str, views: DataFrame,
                              *cutoffs: dt.datetime) -> DataFrame:
    """Lesson-stats mart: a backfill of rows loaded before the first cutoff, then one load for
    the rows up to each later cutoff, and one for the rest."""
    edges = [None, *sorted(cutoffs), None]
    for n, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        part = views if start is None else views.where(F.col("load_dttm") >= F.lit(start))
        part = part if end is None else part.where(F.col("load_dttm") < F.lit(end))
        load_counting_once(spark, path, part, f"load-{n:06d}", lesson_stat_states)
    states = lesson_stat_states(first_delivery(views, same=MART_VIEW_COLUMNS)).schema
    return read_lesson_stats(spark.read.schema(states).parquet(f"{path}/states"))


def mart_backfill_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "mart_lesson_stats_cutoff")
    return backfill_then_incremental(spark, path, table(spark, tables_dir, "lesson_views"),
                                     dt.datetime(2024, 4, 1))


PARTIALS = "lesson_id bigint, view_date date, total_views bigint, load_id string"


def unfolded_partials(spark: SparkSession, partials_path: str, compacted: DataFrame | None) -> DataFrame:
    """Partial rows of the loads that the compacted version does not hold.

    The list of its loads, one short row each, is sent to all tasks: dealt out by load, the
    rows of a large load would all go to one task.
    """
    partials = spark.read.schema(PARTIALS).parquet(partials_path)
    if compacted is None:
        return partials
    return partials.join(F.broadcast(compacted.where("load_id is not null").select("load_id")), "load_id", "left_anti")


def compact_partials(spark: SparkSession, partials_path: str, compact_path: str) -> int:
    """Fold all partial rows into one row per key as a new version.

    Besides the totals, a version lists the loads folded into it, one row with only a
    ``load_id`` each.  Loads written later are therefore added by the next read or fold,
    whatever batches their rows come from, and folding again changes nothing.
    """
    done = tables.read_current(spark, compact_path)
    new = unfolded_partials(spark, partials_path, done)
    loads = new.select("load_id").distinct()
    if done is not None:
        loads = loads.unionByName(done.where("load_id is not null").select("load_id"))
    totals = read_compacted(spark, partials_path, compact_path)
    return tables.write_version(totals.unionByName(loads, allowMissingColumns=True), compact_path)


def read_compacted(spark: SparkSession, partials_path: str, compact_path: str) -> DataFrame:
    """Daily views from the compacted version and the loads written after it."""
    done = tables.read_current(spark, compact_path)
    rows = unfolded_partials(spark, partials_path, done).drop("load_id")
    if done is not None:
        rows = rows.unionByName(done.where("load_id is null").drop("load_id"))
    return (rows.groupBy("lesson_id", "view_date")
            .agg(F.sum("total_views").cast("bigint").alias("total_views")))


def mart_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = workspace(spark, "mart_daily_views_compact")
    partials = f"{root}/partials"
    write_loads(daily_view_partials(first_delivery(table(spark, tables_dir, "lesson_views"),
                                                     same=MART_VIEW_COLUMNS)),
                partials, "backfill")
    compact_partials(spark, partials, f"{root}/compacted")
    compact_partials(spark, partials, f"{root}/compacted")
    return read_compacted(spark, partials, f"{root}/compacted").orderBy("view_date", "lesson_id")
