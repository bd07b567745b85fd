"""App events grouped live into one delivery per learner, closed by size or by time.

Each learner has at most one open batch, kept in the query's checkpointed state.  A full or
overdue batch is delivered at once.  A timer on event time delivers the batch of a learner who
has gone quiet, once the stream has passed its deadline.  Such a batch stays open: if one more
event comes, it joins the batch, and the new delivery replaces the earlier one.

Learners are dealt by a hash of their id to a fixed number of groups.  A group shares one state
row and one timer, so that a micro-batch calls Python once for each group, not for each learner.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_SCHEMA = "user_id bigint, event_id bigint, received_at timestamp_ntz"
DELIVERY = "user_id bigint, batch_no bigint, event_ids array<bigint>, first_us bigint, last_us bigint, closed_by string"
EPOCH = "_epoch"

#: State of a group of learners: one item for each learner in every array.
OPEN_BATCHES = ("user_ids array<bigint>, batch_nos array<bigint>, event_ids array<array<bigint>>, first_us array<bigint>, "
                "last_us array<bigint>, waiting array<boolean>")

#: Number of groups.  A checkpoint holds its state by group, so it must stay the same.
GROUPS = 1024

#: A time after all events, which pandas can still hold.
AFTER_ALL = dt.datetime(2200, 1, 1)

Batch = tuple[int, list[int], int, int]


def add_events(batch: Batch, times: np.ndarray, ids: np.ndarray, interval_us: int, size: int) -> tuple[list[tuple], Batch]:
    """Batches that close, each with its reason, and the one left open, after a learner's next events.

    ``times`` (microseconds) and ``ids`` are in order.  An open batch without events has only its number.
    """
    closed, at = [], 0
    while at < len(times):
        number, held, first, _ = batch
        if not held:
            first = int(times[at])
        last = min(max(int(np.searchsorted(times, first + interval_us)), at), at + size - len(held) - 1)
        held = held + ids[at:last + 1].tolist()
        batch = (number, held, first, int(times[min(last, len(times) - 1)]))
        if last < len(times):
            closed.append((*batch, "size" if len(held) >= size else "time"))
            batch = (number + 1, [], 0, 0)
        at = last + 1
    return closed, batch


def _deliver(interval_us: int, size: int) -> Callable:
    columns = [field.split()[0] for field in DELIVERY.split(", ")]

    def run(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):
            return
        # Of each learner the open batch, and whether a timer has still to deliver it.
        learners = {user: (tuple(batch), waiting) for user, *batch, waiting in zip(*state.get, strict=True)} if state.exists else {}
        out = []
        if not state.hasTimedOut:
            events = pd.concat(list(frames))
            users, times, ids = (events[name].to_numpy() for name in ("user_id", "received_us", "event_id"))
            order = np.lexsort((ids, times, users))
            users, times, ids = users[order], times[order], ids[order]
            starts = np.flatnonzero(np.diff(users, prepend=users[0] - 1))
            for start, end in zip(starts, [*starts[1:], len(users)], strict=True):
                user = int(users[start])
                batch = learners[user][0] if user in learners else (1, [], 0, 0)
                closed, batch = add_events(batch, times[start:end], ids[start:end], interval_us, size)
                out.extend((user, *b) for b in closed)
                learners[user] = (batch, bool(batch[1]))
        now, timers = state.getCurrentWatermarkMs(), []
        for user, (batch, waiting) in learners.items():
            if waiting:
                deadline = (batch[2] + interval_us) // 1000
                if deadline < now:
                    out.append((user, *batch, "end"))
                    learners[user] = (batch, False)
                else:
                    timers.append(deadline)
        state.update(tuple(map(list, zip(*((user, *batch, waiting) for user, (batch, waiting) in learners.items()), strict=True))))
        if timers:
            state.setTimeoutTimestamp(max(min(timers), now + 1))
        if out:
            yield pd.DataFrame(out, columns=columns)

    return run


def deliveries(events: DataFrame, interval_seconds: int, size: int, delay: str = "10 minutes") -> DataFrame:
    """Stream of delivered batches from a stream of ``EVENT_SCHEMA``.

    A micro-batch must hold the events that follow those of the one before it, in order of
    (received_at, event_id); inside it they may lie in any order.  Events more than ``delay`` older than the
    latest one of earlier micro-batches are dropped.  Rows without a learner only move time on.
    """
    if size <= 0 or interval_seconds <= 0:
        raise ValueError("size and interval must be positive")
    arrived = F.col("received_at").cast("timestamp")
    group = F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)))
    timed = (events.select(group.alias("learners"), "user_id", "event_id", arrived.alias("arrived"), F.unix_micros(arrived).alias("received_us"))
             .withWatermark("arrived", delay))
    return timed.groupBy("learners").applyInPandasWithState(
        _deliver(interval_seconds * 1_000_000, size), DELIVERY, OPEN_BATCHES, "append", "EventTimeTimeout")


def start_batch_stream(events: DataFrame, target: str, checkpoint: str, interval_seconds: int, size: int,
                       available_now: bool = True):
    """Write deliveries below ``target``; a repeated micro-batch replaces its own rows."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{EPOCH}={epoch}")

    writer = (deliveries(events, interval_seconds, size).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def end_stream(spark: SparkSession, landing: str) -> None:
    """Land a row that lets time pass for every learner, so that the next run delivers all open batches."""
    spark.createDataFrame([(None, None, AFTER_ALL)], EVENT_SCHEMA).write.parquet(f"{landing}/end")


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """One row per batch, as delivered last."""
    schema = f"{DELIVERY}, {EPOCH} bigint"
    latest = (spark.read.schema(schema).parquet(target).groupBy("user_id", "batch_no")
              .agg(F.max_by(F.struct("event_ids", "first_us", "last_us", "closed_by"), EPOCH).alias("b")))
    return latest.select("user_id", "batch_no", "b.event_ids",
                         F.timestamp_micros("b.first_us").cast("timestamp_ntz").alias("first_received_at"),
                         F.timestamp_micros("b.last_us").cast("timestamp_ntz").alias("last_received_at"), "b.closed_by")
