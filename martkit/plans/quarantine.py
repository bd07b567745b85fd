"""Quarantined users whose ids, ages or dates are only badly formatted, brought back into the warehouse.

The stage keeps clean rows in ``users_clean``, one folder for each replay, and quarantined rows in
the versioned table ``users_quarantine``.  A replay of version ``n`` writes the repaired rows to
folder ``n``, merges them into the dimension, and last writes version ``n + 1`` of the quarantine
without them.  Readers take the clean folders below the current version, so a row is always in
exactly one of both tables, and a stopped replay is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import parse_mixed_date
from martkit.functions.validation import strict_user_flags
from martkit.operators.dedup import latest_per_key
from martkit.plans.warehouse import (LINEAGE, USER_ORDER, VALIDATE_USER_FLAGS_SQL, clean_users, quarantined_users, stage_users,
                                     validate_user_flags)
from martkit.session import table, workspace
from martkit.sources import tables
from martkit.sources.parts import merge_into_parts, read_parts

CLEAN = ("user_id int, name string, age int, email string, registration_date date, load_dttm timestamp_ntz, batch_id int, "
         "source_system string")
DIMENSION = f"{CLEAN}, from_quarantine boolean"
TEXTS = ["user_id_raw", "name_raw", "age_raw", "email_raw", "registration_date_raw"]

USERS_QUARANTINE_REPLAY_SQL = r"""
WITH t AS (SELECT *, regexp_replace(registration_date, '^\s+|\s+$', '', 'g') AS d FROM users_raw),
p AS (SELECT *, CASE
    WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}(T\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?)?')
      THEN regexp_extract(d, '^(\d+)-(\d+)-(\d+)', ['y', 'm', 'd'])
    WHEN regexp_full_match(d, '\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}') THEN regexp_extract(d, '^(\d+).(\d+).(\d+)', ['d', 'm', 'y'])
    WHEN regexp_full_match(d, '\d{8}') THEN regexp_extract(d, '^(\d{4})(\d{2})(\d{2})', ['y', 'm', 'd']) END AS parts FROM t),
landed AS (SELECT user_id, name, age, email, registration_date, load_dttm, batch_id, source_system, false AS repaired FROM users_raw
  UNION ALL SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g'), name, regexp_replace(age, '^\s+|\s+$', '', 'g'), email,
    CASE WHEN parts.y <> '0000' THEN coalesce(strftime(TRY_CAST(parts.y || '-' || lpad(parts.m, 2, '0') || '-' || lpad(parts.d, 2, '0') AS DATE),
      '%Y-%m-%d'), registration_date) ELSE registration_date END, load_dttm, batch_id, source_system, true FROM p),
f AS (""" + VALIDATE_USER_FLAGS_SQL.replace("users_raw", "landed") + r"""),
c AS (SELECT user_id::INTEGER AS user_id, name, age::INTEGER AS age, email, registration_date::DATE AS registration_date,
    load_dttm, batch_id, source_system, repaired
  FROM f WHERE valid_user AND valid_age AND valid_email AND valid_date AND TRY_CAST(user_id AS HUGEINT) <= 2147483647)
SELECT user_id, name, age, email, registration_date, load_dttm, batch_id, source_system, repaired AS from_quarantine FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_dttm DESC NULLS LAST, batch_id DESC NULLS LAST, name DESC NULLS LAST,
  email DESC NULLS LAST, age DESC NULLS LAST, registration_date DESC NULLS LAST, source_system DESC NULLS LAST, repaired) = 1
"""


def repair_users(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows checked again after repair: staged rows, with the row as it was in ``landed``.

    White space around ids and ages is removed, and a registration date in another known layout
    is rewritten.  Names and addresses are left as they are.
    """
    def trimmed(name: str):
        return F.regexp_replace(name, r"^\s+|\s+$", "")

    date = F.coalesce(parse_mixed_date("registration_date_raw").cast("string"), "registration_date_raw")
    repaired = quarantine.select(
        F.struct(*TEXTS, "error_reason").alias("landed"), trimmed("user_id_raw").alias("user_id"), F.col("name_raw").alias("name"),
        trimmed("age_raw").alias("age"), F.col("email_raw").alias("email"), date.alias("registration_date"), *LINEAGE)
    return stage_users(repaired.withColumns(strict_user_flags()), "landed")


def _merge_into_dimension(root: str, clean: DataFrame, from_quarantine: bool) -> None:
    """Let clean rows replace earlier ones of their users; of equal rows the one that needed no repair stays."""
    def latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        rows = stored.unionByName(new).withColumn("as_landed", ~F.col("from_quarantine"))
        return latest_per_key(rows, "user_id", [*USER_ORDER, "as_landed"]).select(stored.columns)

    merge_into_parts(clean.withColumn("from_quarantine", F.lit(from_quarantine)), f"{root}/dim_users", "user_id", DIMENSION, latest)


def load_users(spark: SparkSession, root: str, landed: DataFrame) -> None:
    """Stage landed users as clean and quarantined rows below ``root`` and build the dimension."""
    staged = tables.saved(stage_users(validate_user_flags(landed)), "staged_users")
    clean_users(staged).write.parquet(f"{root}/users_clean/replay=0")
    tables.write_version(quarantined_users(staged), f"{root}/users_quarantine")
    _merge_into_dimension(root, clean_users(staged), from_quarantine=False)


def replay_quarantine(spark: SparkSession, root: str) -> int:
    """Repair what can be repaired, and return the number of rows that left the quarantine.

    The others stay as they landed, with the first rule that they still fail.  A replay that finds
    nothing new writes nothing.
    """
    version = tables.current_version(spark, f"{root}/users_quarantine")
    staged = tables.saved(repair_users(spark.read.parquet(tables.version_path(f"{root}/users_quarantine", version))), "repaired_users")
    if staged.where(~F.col("error_reason").eqNullSafe(F.col("landed.error_reason"))).isEmpty():
        return 0
    repaired = clean_users(staged)
    repaired.write.mode("overwrite").parquet(f"{root}/users_clean/replay={version}")
    _merge_into_dimension(root, repaired, from_quarantine=True)
    failing = staged.where("error_reason is not null").select(*[f"landed.{c}" for c in TEXTS], *LINEAGE, "error_reason")
    tables.write_version(failing, f"{root}/users_quarantine")
    return repaired.count()


def clean_stage(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows, landed and repaired."""
    version = tables.current_version(spark, f"{root}/users_quarantine")
    return spark.read.schema(f"{CLEAN}, replay int").parquet(f"{root}/users_clean").where(F.col("replay") < version).drop("replay")


def users_quarantine_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all landed users, replay the quarantine, and return the user dimension."""
    root = workspace(spark, "users_replay")
    load_users(spark, root, table(spark, tables_dir, "users_raw"))
    replay_quarantine(spark, root)
    return read_parts(spark, f"{root}/dim_users", DIMENSION)
