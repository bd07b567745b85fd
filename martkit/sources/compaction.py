"""Rewriting the many small files of a date-partitioned table into few large ones.

A partition's rows are written to a new folder, compared with the old ones, and only then does
the catalogue point the partition to that folder.  This switch is a single step for each partition,
so a run that is stopped leaves every partition with either its old or its new files.  Old files
stay where they are, for queries that still read them; the storage's retention rules remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import saved


def _files(rows: DataFrame, by: str) -> DataFrame:
    """``(by, file, n)``: the number of rows of each data file.  No column of the files is read."""
    return rows.select(by, F.col("_metadata.file_path").alias("file")).groupBy(by, "file").agg(F.count("*").alias("n"))


def _contents(rows: DataFrame, by: str) -> DataFrame:
    """For each partition its number of rows and a checksum that does not depend on their order."""
    checksum = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(20,0)"))
    return rows.groupBy(by).agg(F.count("*").alias("n"), checksum.alias("checksum"))


def compact_partitions(spark: SparkSession, name: str, path: str, by: str, max_rows: int = 1_000_000) -> DataFrame:
    """Give each partition of the table ``name`` as few files as hold at most ``max_rows`` rows each.

    ``by`` is the table's partition column, a date that is never null.  New files go to a new folder
    below ``path``.  Partitions that are in this state already are left alone.  Returns one row per
    partition: ``by, row_count, files_before, files_after``.
    """
    files = saved(_files(spark.table(name), by), "table_files")
    before = files.groupBy(by).agg(F.sum("n").alias("row_count"), F.count("*").alias("files_before"), F.max("n").alias("most"))
    due = [r[0] for r in before.where((F.col("files_before") > F.ceil(F.col("row_count") / max_rows)) | (F.col("most") > max_rows))
           .select(by).collect()]
    if due:
        _rewrite(spark, name, f"{path}/compacted-{uuid.uuid4().hex[:12]}", by, due, files, max_rows)
    after = _files(spark.table(name), by).groupBy(by).agg(F.count("*").alias("files_after"))
    return before.join(after, by).select(by, "row_count", "files_before", "files_after")


def _rewrite(spark: SparkSession, name: str, folder: str, by: str, due: list, files: DataFrame, max_rows: int) -> None:
    """Rewrite the partitions ``due`` into ``folder`` and switch the table to them.

    A row's place in its partition is its place in its file after the rows of the files before,
    and places are cut every ``max_rows`` rows.  So nothing is sorted, and a large partition is
    written by several tasks.
    """
    old = spark.table(name).where(F.col(by).isin(due))
    earlier = F.sum("n").over(Window.partitionBy(by).orderBy("file")) - F.col("n")
    starts = files.where(F.col(by).isin(due)).select("file", earlier.alias("start"))
    placed = old.select(*old.columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).join(starts, "file")
    (placed.repartition(by, F.floor((F.col("start") + F.col("at")) / max_rows)).select(old.columns)
     .write.option("maxRecordsPerFile", max_rows).partitionBy(by).parquet(folder))

    new = spark.read.schema(old.schema).parquet(folder)
    if not _contents(old, by).exceptAll(_contents(new, by)).isEmpty():
        raise RuntimeError(f"the rows in {folder} are not those of {name}; the table is unchanged")
    for day in due:
        spark.sql(f"ALTER TABLE {name} PARTITION ({by} = DATE '{day}') SET LOCATION '{folder}/{by}={day}'")
    spark.catalog.refreshTable(name)
