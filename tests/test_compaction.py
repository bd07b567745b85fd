"""Compaction of a partitioned table: as few files as allowed, the same rows, and runs stopped before the switch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.sources import compaction
from tests.oracle import normalized


def test_few_files_with_the_same_rows(spark, tmp_path, monkeypatch):
    name = "many_small_files"
    rows = spark.range(100).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("v"),
                                   F.when(F.col("id") < 75, "2024-01-01").otherwise("2024-01-02").cast("date").alias("day"))
    rows.repartition(9, "id").write.option("path", str(tmp_path / "loads")).partitionBy("day").saveAsTable(name)
    (rows.limit(1).withColumn("day", F.lit("2024-01-03").cast("date")).write.mode("append").partitionBy("day")
     .option("path", str(tmp_path / "loads")).saveAsTable(name))
    want = normalized(spark.table(name).collect())

    def files():
        return {r[0] for r in spark.table(name).select("_metadata.file_path").distinct().collect()}

    before = files()
    contents = compaction._contents
    monkeypatch.setattr(compaction, "_contents", lambda rows, by: contents(rows.where("id <> 5") if "compacted-" in rows.inputFiles()[0] else rows, by))
    with pytest.raises(RuntimeError, match="unchanged"):  # a row is missing in the new files
        compaction.compact_partitions(spark, name, str(tmp_path), "day", max_rows=20)
    assert files() == before
    monkeypatch.setattr(compaction, "_contents", contents)

    got = {str(r.day): (r.row_count, r.files_after) for r in compaction.compact_partitions(spark, name, str(tmp_path), "day", max_rows=20).collect()}
    assert got == {"2024-01-01": (75, 4), "2024-01-02": (25, 2), "2024-01-03": (1, 1)}
    assert normalized(spark.table(name).collect()) == want
    assert len(files() & before) == 1  # the partition that had one file keeps it
    after = files()
    compaction.compact_partitions(spark, name, str(tmp_path), "day", max_rows=20)
    assert files() == after
