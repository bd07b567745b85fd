"""Keyed tables of which a load rewrites only changed parts."""

from __future__ import annotations

import pathlib

from martkit.plans import warehouse
from martkit.sources import parts, tables

SCHEMA = "id bigint, status string, at int"


def files(path):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(path).rglob("*.parquet")}


def stored(spark, path):
    return sorted(map(tuple, parts.read_parts(spark, path, SCHEMA).collect()))


def test_a_delta_of_one_key_touches_one_part(spark, tmp_path):
    path = str(tmp_path / "orders")
    assert stored(spark, path) == []
    first = spark.createDataFrame([(n, "new", 1) for n in range(40)], SCHEMA)
    warehouse.upsert_into(path, first, "id", ["at"], parts=8)
    before, index = files(path), parts._index(spark, path)
    delta = spark.createDataFrame([(7, "paid", 2)], SCHEMA)
    warehouse.upsert_into(path, delta, "id", ["at"], parts=8)
    changed = parts._index(spark, path)
    assert len([p for p in index if index[p] != changed[p]]) == 1 and len(index) == len(changed) == 8
    assert before.items() <= files(path).items()
    want = sorted((n, "paid" if n == 7 else "new", 2 if n == 7 else 1) for n in range(40))
    assert stored(spark, path) == want

    version = tables.current_version(spark, f"{path}/index")
    warehouse.upsert_into(path, delta, "id", ["at"], parts=8)  # changes nothing
    assert tables.current_version(spark, f"{path}/index") == version and stored(spark, path) == want
    assert [r.id for r in parts.read_rows_of(delta.select("id"), path, "id", SCHEMA, parts=8).collect()] == [7]


def test_a_part_can_become_empty_and_a_stopped_load_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    parts.merge_into_parts(rows, path, "id", SCHEMA, lambda _, new: new, parts=4)
    spark.createDataFrame([(9, "z", 1, 0)], SCHEMA + ", _part int").write.partitionBy("_part").parquet(f"{path}/loads/load=000002")
    gone = rows.where("id = 1")
    for _ in range(2):
        parts.merge_into_parts(gone, path, "id", SCHEMA, lambda kept, out: kept.join(out, "id", "left_anti"), parts=4)
        assert stored(spark, path) == [(2, "b", 1)]
