"""Live batches equal a replay of all events, wherever the stream is stopped."""

from __future__ import annotations

import datetime as dt
import random

from martkit.streaming import batches

BASE = dt.datetime(2024, 1, 1)


def expected(events, interval, size):
    out, open_ = {}, {}
    for user, event, second in sorted(events, key=lambda e: (e[2], e[1])):
        number, held, first = open_.get(user) or (sum(k[0] == user for k in out) + 1, [], second)
        held = [*held, event]
        why = "size" if len(held) == size else "time" if second >= first + interval else None
        open_[user] = None if why else (number, held, first)
        if why:
            out[user, number] = (held, why)
    return out | {(u, b[0]): (b[1], "end") for u, b in open_.items() if b}


def test_batches_survive_stops_and_quiet_learners(spark, tmp_path):
    rng = random.Random(5)
    events = [(rng.randint(1, 4), i, rng.randint(0, 4000)) for i in range(120)] + [(9, 500, 10), (9, 501, 3990)]
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "batches", "checkpoint"))

    def run():
        source = spark.readStream.schema(batches.EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        batches.start_batch_stream(source, target, checkpoint, 60, 3).awaitTermination()
        return {(r.user_id, r.batch_no): (r.event_ids, r.closed_by) for r in batches.read_batches(spark, target).collect()}

    for part, (low, high) in enumerate([(0, 1500), (1500, 4001)]):
        rows = [(u, e, BASE + dt.timedelta(seconds=s)) for u, e, s in events if low <= s < high]
        spark.createDataFrame(rows, batches.EVENT_SCHEMA).write.parquet(f"{landing}/{part}")
        found = run()
        if part == 0:  # delivered without another event of the learner
            assert found[9, 1] == ([500], "end")
    batches.end_stream(spark, landing)
    assert run() == expected(events, 60, 3)


def test_state_is_kept_by_group_of_learners(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "GROUPS", 4)
    rng = random.Random(6)
    events = [(rng.randint(1, 60), i, rng.randint(0, 900)) for i in range(600)]
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "batches", "checkpoint"))
    for low, high in ((0, 400), (400, 901)):
        rows = [(u, e, BASE + dt.timedelta(seconds=s)) for u, e, s in events if low <= s < high]
        spark.createDataFrame(rows, batches.EVENT_SCHEMA).write.parquet(f"{landing}/{low}")
        if low:
            batches.end_stream(spark, landing)
        source = spark.readStream.schema(batches.EVENT_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        query = batches.start_batch_stream(source, target, checkpoint, 60, 3)
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    got = {(r.user_id, r.batch_no): (r.event_ids, r.closed_by) for r in batches.read_batches(spark, target).collect()}
    assert got == expected(events, 60, 3)
