"""Session helpers: table loading and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that every executor sees
    them and a lost executor can be replaced.  Only a local session without the setting gets
    a fresh folder of its own (as in tests); a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="martkit-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, under the shared root."""
    return f"{shared_root(spark)}/martkit/{job}-{uuid.uuid4().hex[:12]}"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
