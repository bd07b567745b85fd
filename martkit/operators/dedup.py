"""Deduplication of re-delivered rows and latest-row selection.

All selections are hash aggregations keyed on the business key, so that a key repeated many
times is folded map-side before the shuffle instead of being sorted into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that describe a lesson view itself; a re-delivery repeats them unchanged.
VIEW_COLUMNS = ["user_id", "lesson_id", "course_id", "viewed_at", "view_date", "watch_seconds", "device"]


# View columns a mart needs; all fixed-width, so picking them stays a hash aggregation.
MART_VIEW_COLUMNS = ["user_id", "lesson_id", "course_id", "viewed_at", "view_date", "watch_seconds"]


def first_delivery(
    df: DataFrame,
    key: str = "view_id",
    same: Sequence[str] = VIEW_COLUMNS,
    load_time: str = "load_dttm",
    load_batch: str = "batch_id",
) -> DataFrame:
    """One row per ``key``: its first delivery (smallest load time), values and nulls as
    delivered then; later re-deliveries are dropped.

    Copies equal in ``key`` and load time are identical, so each column is taken with
    ``min_by(column, load time)``: one aggregation by ``key`` with a partial (map-side) step,
    which folds a much re-delivered key before the shuffle.  With fixed-width columns only
    (:data:`MART_VIEW_COLUMNS`) the aggregation buffer is fixed-width and Spark runs it as a
    hash aggregate; a text column such as ``device`` makes it sort-based.
    """
    present = [c for c in same if c in df.columns]
    picks = [F.min_by(c, load_time).alias(c) for c in [*present, load_batch]]
    return (df.groupBy(key).agg(*picks, F.min(load_time).alias(load_time))
            .select(key, *present, load_batch, load_time))






def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The greatest row per ``key`` by the columns ``order`` (nulls lowest), values unchanged.

    ``max`` over a struct of (order..., row) is one aggregation with a partial step, so a
    hot key is reduced on each mapper before it crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
