"""Global ordering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead the
rows are range-partitioned on the order key (Spark samples the key to pick balanced
boundaries), sorted within each partition, numbered locally, and shifted by the number of
rows in all earlier partitions.  The per-partition counts are one row per partition, a table
whose size is bounded by the partition count.

The numbered rows are checkpointed (to the session's shared checkpoint folder) before the
counts are taken: the range boundaries come from a sample of the input, and an input that
arrives in a different order on a second evaluation would sample different boundaries, so
both the counts and the rows must come from one materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row in partition


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in the total order ``order``.

    Rows that tie on every order column get consecutive numbers in an arbitrary order, so
    the order should be total (or ties should be identical rows).
    """
    from martkit.session import shared_root

    shared_root(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))
