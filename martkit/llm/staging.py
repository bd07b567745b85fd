"""Intermediate tables written to the cluster's shared folder.

A result that several later steps read is written once as Parquet and read back: the steps
then agree on its rows, a lost executor costs no recomputation, and joins on it start from
plain scans, which lets adaptive execution split their hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import workspace


#: Tables that hold whole texts are written in small row groups, which a task keeps in memory.
ROW_GROUP_BYTES = 16 << 20


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and return the table read back."""
    spark = df.sparkSession
    path = workspace(spark, job)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_few_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session's Python functions take at most ``rows`` rows at a time, as texts can be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, the scale by which hot groups are split."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
