"""Change feeds for sources that only deliver full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """The inserts, updates and deletes that lead from one full extract of a table to the next.

    Returns ``key``, ``op``, ``changed_columns`` (of updates, in column order; else empty) and the
    other columns of ``later``, null for deletes.  Rows that are equal in both give none; null
    equals null and differs from every value.  ``key`` must be unique and never null in either.
    """
    columns = [c for c in later.columns if c != key]
    both = (earlier.select(key, F.struct(*columns).alias("old"))
            .join(later.select(key, F.struct(*columns).alias("new")), key, "full_outer"))
    different = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changed = F.when(op == "update", F.array_compact(F.array(*different))).otherwise(F.array().cast("array<string>"))
    return (both.select(key, op.alias("op"), changed.alias("changed_columns"), *[F.col(f"new.{c}").alias(c) for c in columns])
            .where((F.col("op") != "update") | (F.size("changed_columns") > 0)))
