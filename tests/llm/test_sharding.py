"""Sharding: whole, contiguous and balanced shards that read back as written."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.llm import sharding


def test_shards_are_whole_and_balanced(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") % 4900).alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("shard"))
    placed = sharding.shard_by_bytes(rows, shards=7)
    assert placed.columns == ["doc_id", "size", "shard", "slot"]
    got = placed.collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r.doc_id, r.size) for r in rows.collect())
    by_shard = [[r for r in got if r.shard == n] for n in range(7)]
    for part in by_shard:
        assert sorted(r.slot for r in part) == list(range(len(part)))
    sums = [sum(r.size for r in part) for part in by_shard]
    assert max(sums) - min(sums) <= 4 * 97

    sharding.write_shards(placed, f"{tmp_path}/shards", rows_per_file=100)
    back = spark.read.parquet(f"{tmp_path}/shards").select(*placed.columns)
    assert sorted(back.collect()) == sorted(got)


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(None, 8), (1, 10**9), (1, 10**9)], "doc_id int, size bigint")
    assert sorted(r.slot for r in sharding.shard_by_bytes(rows).collect()) == [0, 0, 0]
    assert sharding.shard_by_bytes(rows.limit(0)).collect() == []
