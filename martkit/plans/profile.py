"""A profile of source tables, from which keys, distribution and required fields are chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import table

SOURCE_TABLES = ("courses", "lessons", "learners", "enrollments", "lesson_views", "users_raw", "learner_changes", "shop_orders",
                 "activity_log", "feed_lines", "api_pages")

WAREHOUSE_PROFILE_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))"
    for t in SOURCE_TABLES) + """),
g AS (SELECT table_name, column_name, v, count(*) AS n FROM v GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_count,
  count(v) AS distinct_count, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0)::BIGINT AS top_count
FROM g GROUP BY table_name, column_name
"""

# Longer texts are compared by their SHA-256 digest, so that whole bodies are not shuffled.
LONGEST_COMPARED = 64


def _values(name: str, rows: DataFrame) -> DataFrame:
    """One row per row and column: the value as text, or its digest if the text is long."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("text")) for c in rows.columns]
    short = F.octet_length("text") <= LONGEST_COMPARED
    return (rows.select(F.inline(F.array(*cells)))
            .select(F.lit(name).alias("table_name"), "column_name", F.when(short, F.col("text")).alias("text"),
                    F.when(~short, F.sha2("text", 256)).alias("digest")))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the named tables: rows, nulls, different values and the most frequent value's rows.

    All counts are exact.  ``top_count`` shows what a distribution by the column would put in one
    place.  A column is a key if it has no nulls and as many different values as rows.  Equal
    values are counted before the shuffle, so a frequent one costs no more than others.  Columns
    of an empty table have zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    values = None
    for name, rows in tables.items():
        cells = _values(name, rows)
        values = cells if values is None else values.unionAll(cells)
    counted = values.groupBy("table_name", "column_name", "text", "digest").agg(F.count("*").alias("n"))
    known = F.coalesce("text", "digest").isNotNull()
    profile = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.count_if(known).alias("distinct_count"), F.max(F.when(known, F.col("n"))).alias("top_count"))
    columns = spark.createDataFrame([(name, c) for name, rows in tables.items() for c in rows.columns], "table_name string, column_name string")
    return columns.join(profile, ["table_name", "column_name"], "left").fillna(0)


def warehouse_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_columns({t: table(spark, tables_dir, t) for t in SOURCE_TABLES})
