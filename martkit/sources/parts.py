"""Keyed tables split by a hash of their key, of which a load replaces only the parts it changes.

A load reads and merges the parts that hold changed keys and writes them to a folder of its own.
A small index, itself a versioned table, says for each part which load wrote its rows; it is
written last.  A stopped load therefore leaves the table as it was, and a load that changes
nothing leaves even the index alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources import tables

PART = "_part"


def _index(spark: SparkSession, path: str) -> dict[int, tuple[int, int, str]]:
    """For each part with rows: the load that wrote it, its number of rows and their checksum."""
    index = tables.read_current(spark, f"{path}/index")
    return {} if index is None else {r[PART]: (r["load"], r["n"], r["checksum"]) for r in index.collect()}  # one row per part


def _read(spark: SparkSession, path: str, schema, index: dict[int, tuple[int, int, str]]) -> DataFrame:
    folders = [f"{path}/loads/load={load:06d}/{PART}={part}" for part, (load, _, _) in sorted(index.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _part(key: str | Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(parts)).cast("int")


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of the table; none if nothing was loaded yet."""
    return _read(spark, path, schema, _index(spark, path))


def read_rows_of(keys: DataFrame, path: str, key: str | Sequence[str], schema, parts: int = 64) -> DataFrame:
    """The rows whose key stands in ``keys``, from the parts that can hold them."""
    touched = {r[0] for r in keys.select(_part(key, parts)).distinct().collect()}
    index = {p: of for p, of in _index(keys.sparkSession, path).items() if p in touched}
    return _read(keys.sparkSession, path, schema, index).join(keys, key, "left_semi")


def merge_into_parts(changes: DataFrame, path: str, key: str | Sequence[str], schema,
                     merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = 64) -> list[int]:
    """Apply ``merge(rows, changes)`` to the parts that hold keys of ``changes``; the parts that became other ones.

    ``merge`` gets the stored rows of these parts and returns their new rows with the columns of
    ``schema``, keeping rows of other keys.  ``parts`` must stay the same for a table.  Its files
    grow with ``1 / parts`` of the table, so a table of many terabytes wants thousands.
    """
    spark, part = changes.sparkSession, _part(key, parts)
    index = _index(spark, path)
    touched = {r[0] for r in changes.select(part).distinct().collect()}
    stored = _read(spark, path, schema, {p: of for p, of in index.items() if p in touched})
    merged = merge(stored, changes)
    rows = merged.withColumn(PART, part)
    load = 1 + max((of[0] for of in index.values()), default=0)
    while tables.exists(spark, f"{path}/loads/load={load:06d}"):  # left by a stopped load, or one that changed nothing
        load += 1
    folder = f"{path}/loads/load={load:06d}"
    rows.repartition(PART).write.partitionBy(PART).parquet(folder)

    written = spark.read.schema(rows.schema).parquet(folder)
    checksum = F.sum(F.xxhash64(*merged.columns).cast("decimal(20,0)")).cast("string")
    new = {r[PART]: (load, r["n"], r["checksum"]) for r in written.groupBy(PART).agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()}
    changed = sorted(p for p in touched if new.get(p, (0, 0, ""))[1:] != index.get(p, (0, 0, ""))[1:])
    if changed:
        index = {p: of for p, of in index.items() if p not in changed} | {p: new[p] for p in changed if p in new}
        tables.write_version(spark.createDataFrame([(p, *of) for p, of in index.items()],
                                                   f"{PART} int, load int, n bigint, checksum string").coalesce(1), f"{path}/index")
    return changed
