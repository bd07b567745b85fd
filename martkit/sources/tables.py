"""Versioned Parquet tables: every write is a new version folder, readers take the newest.

A load computes ``(current table, changes) -> new table`` and writes the result as version
``n + 1`` next to version ``n``; nothing is overwritten in place, so a failed write leaves the
current version readable and the new version is only picked up once its ``_SUCCESS`` marker
exists.  Listing uses the Hadoop file system of the path, so it works on any cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import workspace

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version, or ``None`` (or an empty frame of ``schema``)."""
    v = current_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(version_path(path, v))


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and return its number."""
    spark = df.sparkSession
    v = (current_version(spark, path) or 0) + 1
    while exists(spark, version_path(path, v)):  # left by a stopped write
        v += 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(path, v))
    return v


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and return the table read back.

    Several later steps then agree on its rows, and a lost executor costs no recomputation.
    """
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return bool(fs.exists(root))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder of a layer if it is absent."""
    fs, root, _ = _fs(spark, path)
    if not fs.exists(root):
        fs.mkdirs(root)


def clustered_for(df: DataFrame, partition_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition rows on the table's partition columns before a partitioned write.

    Each task then writes a few neighbouring partition folders instead of every task writing
    every folder, and a hash of the whole row as the last range key lets a very large
    partition value span several tasks.
    """
    from pyspark.sql import functions as F

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in partition_cols],
                                 F.xxhash64(*[F.col(c) for c in df.columns]))
