"""Contiguous shards of near-equal byte size.

The rows stand in a fixed random order.  Each slice of that order is summed, prefix sums over
the slices and inside them give every row the bytes before it, and the line of bytes is cut at
equal targets.  A shard is thus a contiguous run of rows, and no shard differs from another by
more than the rows on its two cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.running import running_totals
from martkit.llm.staging import saved
from martkit.session import table


def shard_by_bytes(rows: DataFrame, size: str = "size", shards: int = 24, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    ``size`` names a column of positive sizes; a row belongs to the shard in which its middle
    byte falls.  ``key`` names the columns whose hash orders the rows.  Columns named ``shard``
    or ``slot`` are replaced.  Rows with equal keys, also repeated ones, stand side by side; an
    empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ordered = rows.select(*[F.col(f"`{c}`") for c in kept]).withColumn("_order", F.xxhash64(*key))
    placed = running_totals(ordered, "_order", {"_bytes": F.col(size).cast("long"), "_rows": F.lit(1).cast("long")})
    total = rows.agg(F.sum(F.col(size).cast("long"))).first()[0] or 1
    middle = F.col("_bytes") + F.floor(F.col(size) / 2)
    shard = F.least(F.floor(middle / F.lit(total) * shards), F.lit(shards - 1)).cast("int")
    placed = saved(placed.withColumn("shard", shard).drop("_order", "_bytes"), "shards")
    first = placed.groupBy("shard").agg(F.min("_rows").alias("_first"))
    # One row for each shard.
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_rows") - F.col("_first"))
            .select(*[F.col(f"`{c}`") for c in kept], "shard", "slot"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard as a folder ``shard=n`` of Parquet files, in slot order within a file."""
    files = placed.withColumn("_file", F.floor(F.col("slot") / rows_per_file))
    (files.repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file")
     .write.partitionBy("shard").parquet(path))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents into 24 shards with near-equal bytes of text."""
    text = F.coalesce("text", F.lit(""))
    docs = saved(table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    placed = shard_by_bytes(docs, key=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
