"""Streaming delivery of the order feed to a clean sink and a quarantine sink.

Each micro-batch routes every row once (amount null or not positive -> quarantine) and
writes both routes into the micro-batch's own partitions, so a replayed micro-batch replaces
its rows instead of adding them again; the checkpoint resumes after the last committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.orders import route_orders

EPOCH = "_epoch"


def deliver_batch(batch: DataFrame, epoch: int, root: str) -> None:
    routed = route_orders(batch).withColumn(EPOCH, F.lit(epoch))
    (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("route", EPOCH).parquet(f"{root}/orders_routed"))


def start_route_stream(source: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    writer = (source.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: deliver_batch(batch, epoch, root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Both sinks as one frame with the route of each row."""
    return spark.read.parquet(f"{root}/orders_routed").drop(EPOCH)
