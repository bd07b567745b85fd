"""Following pointers along ordered rows, in parallel for any number of rows of a key.

Some rules name for each row where the next step begins: the row after the batch that starts
here, say.  Which rows are reached from a key's first row then depends on all earlier ones.
:func:`reached` answers that without walking along a key in one task.  Rows are cut into
blocks by position.  For every row of a block it is computed where a path that enters there
leaves the block.  These exits are pointers again, between far fewer rows, as paths that
meet stay together; wider blocks of them are treated in the same way, until one block holds a
key.  On the way back each block knows where the path enters it, and marks its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from martkit.session import workspace

#: Positions stay below 2**48, so that a block's number and a position fit one integer.
POSITION_BITS = 48
STEPS = ArrayType(StructType().add("pos", LongType()).add("nxt", LongType()))


def _links(steps: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all steps of an array of blocks: block, position, next position, and the index of the
    next step, which is the step itself where the path leaves the block."""
    sizes = np.diff(steps.offsets.to_numpy())
    flat = steps.flatten()
    pos, nxt = (flat.field(i).to_numpy() for i in (0, 1))
    block = np.repeat(np.arange(len(sizes)), sizes)
    here, there = block << POSITION_BITS | pos, block << POSITION_BITS | nxt
    found = np.minimum(np.searchsorted(here, there), max(len(here) - 1, 0))
    return block, pos, nxt, np.where(here[found] == there, found, np.arange(len(here)))


@F.arrow_udf(STEPS)
def _exits(steps: pa.Array) -> pa.Array:
    """For each step of a block, where a path that enters there goes on after the block."""
    _, pos, nxt, last = _links(steps)
    while not np.array_equal(further := last[last], last):
        last = further
    out = pa.StructArray.from_arrays([pa.array(pos), pa.array(nxt[last])], ["pos", "nxt"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.diff(steps.offsets.to_numpy()))], pa.int32()), out)


@F.arrow_udf(ArrayType(LongType()))
def _path(steps: pa.Array, entry: pa.Array) -> pa.Array:
    """The positions in a block that a path from ``entry`` reaches."""
    block, pos, _, link = _links(steps)
    on = pos == entry.to_numpy()[block]
    while True:
        on[link[on]] = True
        if np.array_equal(further := link[link], link):
            break
        link = further
    counts = np.bincount(block[on], minlength=len(steps))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(pos[on]))


def reached(jumps: DataFrame, key: str | Sequence[str], block_rows: int = 4096, widen: int = 32) -> DataFrame:
    """Positions ``(<key>, pos)`` on the path from each key's position 1.

    ``jumps`` has the key, ``pos`` (``bigint``, from 1, unique within the key) and ``nxt``, a later position;
    a path ends where no row has the next position.  Blocks span ``block_rows`` positions
    and ``widen`` times as many on each further level; the result is the same for all
    widths.  A key must not be null; an empty table gives an empty result.
    """
    if block_rows < 1 or widen < 2:
        raise ValueError("blocks must hold a row and widen at least twofold")
    keys = [key] if isinstance(key, str) else list(key)
    spark, folder = jumps.sparkSession, workspace(jumps.sparkSession, "chains")
    step = F.struct("pos", F.col("nxt").cast("bigint").alias("nxt"))
    (jumps.groupBy(*keys, F.floor((F.col("pos") - 1) / block_rows).cast("bigint").alias("block"))
     .agg(F.array_sort(F.collect_list(step)).alias("steps")).write.parquet(folder))
    blocks = spark.read.parquet(folder)
    if blocks.where("block > 0").isEmpty():
        entries = blocks.withColumn("entry", F.lit(1).cast("bigint"))
    else:
        exits = blocks.select(*keys, F.inline(_exits("steps")))
        into = exits.select(*keys, F.col("nxt").alias("pos")).distinct()
        first = exits.where("pos = 1")
        between = exits.where("pos > 1").join(into, [*keys, "pos"], "left_semi").unionByName(first)
        at = reached(between, keys, block_rows * widen, widen)
        at = at.select(*keys, F.floor((F.col("pos") - 1) / block_rows).cast("bigint").alias("block"), F.col("pos").alias("entry"))
        entries = blocks.join(at, [*keys, "block"])
    return entries.select(*keys, F.explode(_path("steps", "entry")).alias("pos"))
