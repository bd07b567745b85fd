"""Replays of quarantined users: what is repaired, what stays, and runs stopped halfway or repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.plans import quarantine
from martkit.sources import tables
from martkit.sources.parts import read_parts

# Made-up users: (user_id, name, age, email, registration_date, day of loading).
USERS = [("1", "Ann", "30", "ann@x", "2024-01-02", 1), (" 1 ", "Ann B", "31", "ann@x", "2024-01-02", 2),
         ("2", "Bo", "40", "bo@x", "2024-01-02", 3), ("2 ", "Bo old", "39", "bo@x", "05.01.2024", 1),
         ("3", "Cy", " 50", "cy@x", "2024-02-30", 1), (" 4", "Di", "20", "none", "2024-01-02", 1), (None, None, None, None, None, 1)]


def test_replay_is_complete_and_repeatable(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    landed = spark.createDataFrame([(*u[:5], dt.datetime(2024, 3, u[5]), 1, "files") for u in USERS],
                                   "user_id string, name string, age string, email string, registration_date string, "
                                   "load_dttm timestamp_ntz, batch_id int, source_system string")
    quarantine.load_users(spark, root, landed)

    def state():
        kept = tables.read_current(spark, f"{root}/users_quarantine")
        return (sorted((r.user_id, r.name) for r in quarantine.clean_stage(spark, root).collect()),
                sorted((str(r.user_id_raw), r.error_reason) for r in kept.collect()),
                sorted((r.user_id, r.name, r.from_quarantine) for r in read_parts(spark, f"{root}/dim_users", quarantine.DIMENSION).collect()))

    loaded = state()
    assert len(loaded[0]) == 2 and len(loaded[1]) == 5

    def stop(*_):
        raise InterruptedError

    write = tables.write_version
    monkeypatch.setattr(tables, "write_version", stop)
    with pytest.raises(InterruptedError):
        quarantine.replay_quarantine(spark, root)
    assert state()[:2] == loaded[:2]  # no row is in both stage tables
    monkeypatch.setattr(tables, "write_version", write)

    quarantine.replay_quarantine(spark, root)
    want = ([(1, "Ann"), (1, "Ann B"), (2, "Bo"), (2, "Bo old")],
            [(" 4", "invalid_email"), ("3", "invalid_registration_date"), ("None", "invalid_user_id")],
            [(1, "Ann B", True), (2, "Bo", False)])
    assert state() == want
    assert quarantine.replay_quarantine(spark, root) == 0
    assert state() == want
