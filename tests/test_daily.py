"""The day-by-day warehouse load: balances against SQL, and runs stopped between any two writes."""

from __future__ import annotations

import os

import pytest

from martkit.plans import daily
from martkit.session import table
from tests.conftest import data_dir, table_dirs
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_balances_equal_sql(spark, tables_dir):
    assert_same(daily.warehouse_daily_run_job(spark, tables_dir), tables_dir, daily.WAREHOUSE_DAILY_RUN_SQL)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 4, 5])
def test_a_stopped_run_goes_on_where_it_was(spark, tmp_path, monkeypatch, writes):
    users, views = (table(spark, os.path.join(data_dir(), "sf0.001"), t).where("load_dttm < '2024-01-09'") for t in ("users_raw", "lesson_views"))
    want = normalized(daily.run_daily(spark, str(tmp_path / "whole"), users, views).collect())
    root, write, done = str(tmp_path / "stopped"), daily._write_days, []

    def stop(df, path):
        if len(done) == 6 + writes:  # a step writes six tables
            raise Stopped
        done.append(path)
        return write(df, path)

    monkeypatch.setattr(daily, "_write_days", stop)
    with pytest.raises(Stopped):
        daily.run_daily(spark, root, users, views, days_at_once=3)
    assert daily.ledger(spark, root).count() == 3
    monkeypatch.setattr(daily, "_write_days", write)
    for _ in range(2):
        assert normalized(daily.run_daily(spark, root, users, views, days_at_once=4).collect()) == want
    folds = [normalized(daily.users_on(spark, str(tmp_path / run), want_day).collect()) for run in ("whole", "stopped")
             for want_day in [daily.ledger(spark, root).agg({"load_date": "max"}).first()[0]]]
    assert folds[0] == folds[1] and folds[0]
