"""Mergeable aggregate states stored as ordinary columns.

A state is a (partial, merge, finish) triple of column expressions.  Counts and sums merge
with ``sum``, extremes with ``min``/``max``.  Exact distinct sets need no state type: a mart keeps
one row per key and value, so no single row grows with the data and a hot key is spread over as
many rows as it has values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def avg_state(col: str | Column) -> Column:
    """Partial average state: ``struct(sum, count)`` of the non-null values."""
    return F.struct(F.sum(col).alias("sum"), F.count(col).alias("count"))


def avg_finish(total: str | Column, count: str | Column) -> Column:
    """Finish an average from merged sums and counts; null when nothing was counted."""
    return F.try_divide(F.col(total) if isinstance(total, str) else total,
                        F.col(count) if isinstance(count, str) else count).cast("double")


def sketch_state(col: str | Column, lg_k: int = 12) -> Column:
    """Partial approximate-distinct state: an HLL sketch (binary, mergeable)."""
    return F.hll_sketch_agg(col, lg_k)


def sketch_merge(col: str | Column) -> Column:
    """Merge HLL sketches; sketches of different sizes are allowed."""
    return F.hll_union_agg(col, True)


def sketch_finish(col: str | Column) -> Column:
    """The estimate of a merged HLL sketch."""
    return F.hll_sketch_estimate(col)
