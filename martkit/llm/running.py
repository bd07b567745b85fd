"""Running totals over tables of any size, in a fixed random order.

One window over all rows, or over a group that holds a third of them, would run in one task.
Here the order is a hash of each row, whose leading bits cut a group into slices of similar
size.  Slices are summed first, the sums of earlier slices are added to each slice's rows, and
only rows of one slice are sorted together.  The order does not depend on the slices, so it is
the same in every run and session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.staging import saved, shuffle_partitions


def running_totals(rows: DataFrame, order: str, totals: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Add to each row the sums over the rows before it in its group.

    ``order`` names a ``bigint`` column of hashes; rows with equal hashes follow each other in any
    order.  ``totals`` gives the new ``bigint`` columns and what each sums up; ``by`` names the
    group's columns, none for the whole table.  Nulls in them form groups of their own.
    """
    bits = max(1, (shuffle_partitions(rows) - 1).bit_length())
    unsigned = F.col(order).bitwiseXOR(F.lit(-(1 << 63)))
    rows = rows.withColumn("_slice", F.shiftrightunsigned(unsigned, 64 - bits))
    sums = saved(rows.groupBy(*by, "_slice").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()]), "slice-totals")
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_slice").alias("_of"),
                         *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    inside = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({name: F.coalesce(F.sum(c).over(inside), F.lit(0)) for name, c in totals.items()})
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by] + [F.col("_slice") == F.col("_of")]
    joined = rows.join(before, same)
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(
        "_slice", "_of", *[f"_{name}" for name in totals], *[f"_by_{c}" for c in by])
