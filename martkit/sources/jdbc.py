"""Relational databases over JDBC: batched inserts and parallel range reads.

The driver class and URL are the caller's; no database ships with this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batches(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                  mode: str = "append", properties: dict | None = None) -> None:
    """Insert ``df`` into ``table``, ``batch_size`` rows per statement batch, each task on
    its own connection."""
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split over ``partitions`` ranges of the integer ``column``; each range is
    one query and one task.  ``lower``/``upper`` only shape the ranges: no row is filtered."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
