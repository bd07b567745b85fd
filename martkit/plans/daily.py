"""The warehouse load, day by day: landed users and views through stage and core into the mart.

Every table is partitioned by the load day, and each day only adds its own partitions: landed and
staged users, the latest clean row of each user of the day, the views that came for the first
time, and their counts for the mart.  Reading folds the days.  The ledger gets a day's balance
after all its partitions are written, so a run that was stopped anywhere starts again at the first
day without a balance and writes the same partitions once more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import MART_VIEW_COLUMNS, first_delivery, latest_per_key
from martkit.plans.warehouse import RAW_COLUMNS, USER_ORDER, clean_users, latest_users, quarantined_users, stage_users, validate_user_flags
from martkit.session import table, workspace
from martkit.sources import tables

DAY = "load_date"
COUNTS = ["users_landed", "users_clean", "users_quarantined", "core_users", "views_delivered", "views_new", "core_views", "mart_views"]
LEDGER = f"{DAY} date, " + ", ".join(f"{c} bigint" for c in COUNTS)
CORE_USERS = ("user_id int, name string, age int, email string, registration_date date, load_dttm timestamp_ntz, batch_id int, "
              f"source_system string, {DAY} date")

WAREHOUSE_DAILY_RUN_SQL = r"""
WITH f AS (SELECT load_dttm::DATE AS d, user_id,
    coalesce(regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS HUGEINT) <= 2147483647
      AND regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS HUGEINT) BETWEEN 0 AND 120 AND strpos(email, '@') > 1
      AND regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(registration_date, 4) <> '0000'
      AND strftime(TRY_STRPTIME(registration_date, '%Y-%m-%d'), '%Y-%m-%d') = registration_date, false) AS ok FROM users_raw),
u AS (SELECT d, count(*) AS landed, count(*) FILTER (WHERE ok) AS clean FROM f GROUP BY d),
nu AS (SELECT d, count(*) AS n FROM (SELECT min(d) AS d FROM f WHERE ok GROUP BY TRY_CAST(user_id AS HUGEINT)) GROUP BY d),
v AS (SELECT load_dttm::DATE AS d, count(*) AS delivered FROM lesson_views GROUP BY 1),
nv AS (SELECT d, count(*) AS n FROM (SELECT min(load_dttm)::DATE AS d FROM lesson_views GROUP BY view_id) GROUP BY d),
days AS (SELECT d FROM u UNION SELECT d FROM v)
SELECT days.d AS load_date, coalesce(landed, 0)::BIGINT AS users_landed, coalesce(clean, 0)::BIGINT AS users_clean,
  coalesce(landed - clean, 0)::BIGINT AS users_quarantined, sum(coalesce(nu.n, 0)) OVER w::BIGINT AS core_users,
  coalesce(delivered, 0)::BIGINT AS views_delivered, coalesce(nv.n, 0)::BIGINT AS views_new,
  sum(coalesce(nv.n, 0)) OVER w::BIGINT AS core_views, sum(coalesce(nv.n, 0)) OVER w::BIGINT AS mart_views
FROM days LEFT JOIN u ON u.d = days.d LEFT JOIN nu ON nu.d = days.d LEFT JOIN v ON v.d = days.d LEFT JOIN nv ON nv.d = days.d
WINDOW w AS (ORDER BY days.d)
"""


def _write_days(df: DataFrame, path: str) -> DataFrame:
    """Write each day's partition anew, and read the table back."""
    (tables.clustered_for(df, [DAY]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_keys(rows: DataFrame, path: str, key: str, first: dt.date) -> DataFrame:
    """The earliest day of each key of ``rows`` that the table at ``path`` lacks before ``first``."""
    days = rows.groupBy(key).agg(F.min(DAY).alias(DAY))
    if tables.exists(rows.sparkSession, path):
        known = rows.sparkSession.read.schema(rows.select(key, DAY).schema).parquet(path).where(F.col(DAY) < first)
        days = days.join(known.select(key), key, "left_anti")
    return days


def load_days(spark: SparkSession, root: str, users: DataFrame, views: DataFrame, days: Sequence[dt.date]) -> None:
    """Load some consecutive days, all days before them being loaded, and write their balances."""
    day = F.to_date("load_dttm")
    users, views = (t.withColumn(DAY, day).where(F.col(DAY).between(days[0], days[-1])) for t in (users, views))
    within = F.col(DAY).between(days[0], days[-1])

    landed = _write_days(users.select(*RAW_COLUMNS, DAY), f"{root}/raw/users").where(within)
    staged = stage_users(validate_user_flags(landed)).withColumn(DAY, day)
    clean = _write_days(clean_users(staged).withColumn(DAY, day), f"{root}/stage/users_clean").where(within)
    bad = _write_days(quarantined_users(staged).withColumn(DAY, day), f"{root}/stage/users_quarantine").where(within)
    new_users = _new_keys(clean, f"{root}/core/users", "user_id", days[0]).groupBy(DAY).agg(F.count("*").alias("core_users")).collect()
    _write_days(latest_per_key(clean, [DAY, "user_id"], USER_ORDER), f"{root}/core/users")

    first = first_delivery(views, same=[*MART_VIEW_COLUMNS, "device"]).withColumn(DAY, day)
    fresh = first.join(_new_keys(first, f"{root}/core/views", "view_id", days[0]).select("view_id"), "view_id", "left_semi")
    core = _write_days(fresh, f"{root}/core/views").where(within)
    partials = core.groupBy("lesson_id", "view_date", DAY).agg(F.count("*").alias("total_views"))
    mart = _write_days(partials, f"{root}/mart/daily_views").where(within)

    # One row per day from here on.
    counted = {
        "users_landed": landed.groupBy(DAY).count(), "users_clean": clean.groupBy(DAY).count(), "users_quarantined": bad.groupBy(DAY).count(),
        "views_delivered": views.groupBy(DAY).count(), "views_new": core.groupBy(DAY).count(), "mart_views": mart.groupBy(DAY).agg(F.sum("total_views"))}
    by_day = {name: {r[0]: r[1] for r in rows.collect()} for name, rows in counted.items()} | {"core_users": {r[0]: r[1] for r in new_users}}
    last = ledger(spark, root).where(F.col(DAY) < days[0]).orderBy(F.desc(DAY)).first()
    totals = {c: last[c] if last else 0 for c in ("core_users", "core_views", "mart_views")}
    balances = []
    for d in days:
        row = {name: rows.get(d, 0) for name, rows in by_day.items()}
        totals = {"core_users": totals["core_users"] + row["core_users"], "core_views": totals["core_views"] + row["views_new"],
                  "mart_views": totals["mart_views"] + row["mart_views"]}
        balances.append((d, *[(row | totals)[c] for c in COUNTS]))
    spark.createDataFrame(balances, LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The balance of each finished day."""
    if not tables.exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger")


def run_daily(spark: SparkSession, root: str, users: DataFrame, views: DataFrame, days_at_once: int = 366) -> DataFrame:
    """Load all days that have no balance yet, in order, and return the balances.

    A day is a date of ``load_dttm``.  A daily run finds one new day; after an outage, or for a
    backfill, up to ``days_at_once`` days share their Spark jobs.
    """
    days = users.select(F.to_date("load_dttm").alias(DAY)).union(views.select(F.to_date("load_dttm"))).distinct()
    days = sorted({r[0] for r in days.collect()} - {r[0] for r in ledger(spark, root).select(DAY).collect()})
    for at in range(0, len(days), days_at_once):
        load_days(spark, root, users, views, days[at:at + days_at_once])
    return ledger(spark, root)


def users_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The user dimension as it was after a day."""
    return latest_users(spark.read.schema(CORE_USERS).parquet(f"{root}/core/users").where(F.col(DAY) <= day).drop(DAY))


def warehouse_daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of the landed users and views, and report each day's balance."""
    return run_daily(spark, workspace(spark, "warehouse_daily"), table(spark, tables_dir, "users_raw"), table(spark, tables_dir, "lesson_views"))
