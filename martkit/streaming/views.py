"""Structured Streaming upkeep of the core view fact and the lesson marts.

The lesson-view fact arrives as files in load order.  Each micro-batch:

1. keeps the first delivery of each ``view_id`` in the batch and drops views already stored
   in the core fact by an earlier micro-batch (anti-join on ``(view_date, view_id)``; only
   fact partitions of the batch's dates are read, a re-delivery having its view's date);
2. writes each mart's partial or state rows for those views into the mart's partition of
   the micro-batch (``load_id``);
3. appends those views to the core fact, partitioned by ``view_date`` and the micro-batch id.
   This comes last, because a write to the fact drops what is kept in memory of reads from it,
   and the new views would be worked out again for each mart.

Every write replaces only the micro-batch's own partitions, so a micro-batch replayed after a
failure rewrites the same rows, and the checkpoint makes a restarted query resume after the
last committed micro-batch.  No watermark is used: a late view is counted whenever it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import first_delivery
from martkit.plans import marts
from martkit.sources import tables

EPOCH = "_epoch"
FACT_COLUMNS = ["view_id", "user_id", "lesson_id", "course_id", "viewed_at", "view_date",
                "watch_seconds", "device", "batch_id", "load_dttm"]

# A mart writer turns the new views of a micro-batch into the rows stored for that load.
MartWriter = Callable[[SparkSession, DataFrame], DataFrame]


def daily_views_writer(spark: SparkSession, new_views: DataFrame) -> DataFrame:
    return marts.daily_view_partials(new_views)


def lesson_stats_writer(spark: SparkSession, new_views: DataFrame) -> DataFrame:
    return marts.lesson_stat_states(new_views)


def watch_time_writer(spark: SparkSession, new_views: DataFrame) -> DataFrame:
    return marts.watch_time_states(new_views)


def viewer_sketch_writer(spark: SparkSession, new_views: DataFrame) -> DataFrame:
    return marts.viewer_sketches(new_views)


def popularity_writer(tables_dir: str) -> MartWriter:
    """Popularity states; lesson and course titles are read when each micro-batch runs."""
    def write(spark: SparkSession, new_views: DataFrame) -> DataFrame:
        from martkit.session import table
        return marts.popularity_states(new_views, table(spark, tables_dir, "lessons"),
                                       table(spark, tables_dir, "courses"))
    return write


def new_views(spark: SparkSession, fact_path: str, batch: DataFrame, epoch: int) -> DataFrame:
    """First deliveries in ``batch`` of views not stored by an earlier micro-batch."""
    fresh = first_delivery(batch)
    if not tables.exists(spark, fact_path):
        return fresh
    # The batch's dates (at most a few hundred) prune the fact to the partitions that can
    # hold a re-delivered view.
    dates = [r["view_date"] for r in batch.select("view_date").distinct().collect()]
    key = batch.select("view_date", "view_id", F.lit(epoch).alias(EPOCH)).schema
    stored = (spark.read.schema(key).parquet(fact_path)
              .where(F.col("view_date").isin(dates) & (F.col(EPOCH) < epoch))
              .select("view_date", "view_id"))
    return fresh.join(stored, ["view_date", "view_id"], "left_anti")


def process_batch(spark: SparkSession, batch: DataFrame, epoch: int, root: str,
                  writers: dict[str, MartWriter]) -> None:
    """Apply one micro-batch to the core fact and every mart under ``root``."""
    fact_path = f"{root}/core/fact_views"
    views = new_views(spark, fact_path, batch, epoch).persist()
    try:
        for name, writer in writers.items():
            marts.write_loads(writer(spark, views), f"{root}/mart/{name}", f"e{epoch:09d}")
        fact_rows = views.select(*FACT_COLUMNS).withColumn(EPOCH, F.lit(epoch))
        (tables.clustered_for(fact_rows, ["view_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("view_date", EPOCH).parquet(fact_path))
    finally:
        views.unpersist()


def start_views_stream(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                       writers: dict[str, MartWriter], available_now: bool = True):
    """Start the streaming query over ``source`` (a streaming frame of fact rows)."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, batch, epoch, root, writers)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/core/fact_views").select(*FACT_COLUMNS)


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/mart/{name}")


def file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landed under ``landing`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True).parquet(landing))

