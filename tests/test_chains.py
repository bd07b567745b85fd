"""Paths along pointers equal a walk from row to row, whatever the width of the blocks."""

from __future__ import annotations

import random

import pytest

from martkit.operators.chains import reached

SCHEMA = "user bigint, kind string, pos bigint, nxt bigint"


def walk(jumps):
    at, found = 1, []
    while at in jumps:
        found.append(at)
        at = jumps[at]
    return found


@pytest.mark.parametrize(("block_rows", "widen"), [(3, 2), (4096, 32)])
def test_paths_equal_a_walk(spark, block_rows, widen):
    rng = random.Random(3)
    keys = {(1, "a"): 120, (1, "b"): 1, (2, "a"): 7}
    jumps = {k: {i: i + rng.randint(1, 9) for i in range(1, n + 1)} for k, n in keys.items()}
    df = spark.createDataFrame([(*k, i, j) for k, steps in jumps.items() for i, j in steps.items()], SCHEMA)
    got = sorted(map(tuple, reached(df, ["user", "kind"], block_rows, widen).collect()))
    assert got == sorted((*k, i) for k, steps in jumps.items() for i in walk(steps))


def test_empty_table_and_wrong_widths(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert reached(empty, ["user", "kind"]).collect() == []
    with pytest.raises(ValueError):
        reached(empty, ["user", "kind"], block_rows=0)
    with pytest.raises(ValueError):
        reached(empty, ["user", "kind"], widen=1)
