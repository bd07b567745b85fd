"""Watch-time quantiles within their error for several splits into loads, and the roll-up against SQL."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.dedup import MART_VIEW_COLUMNS, first_delivery
from martkit.plans import engagement
from martkit.session import table
from tests.conftest import data_dir, table_dirs
from tests.oracle import assert_same


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_rollup_equals_sql(spark, tables_dir):
    assert_same(engagement.engagement_rollup_job(spark, tables_dir), tables_dir, engagement.ENGAGEMENT_ROLLUP_SQL)


def test_rollup_repeats_no_row_of_a_learner(spark):
    tables_dir = os.path.join(data_dir(), "sf0.001")
    rows = engagement.engagement_rollup(table(spark, tables_dir, "lesson_views"), table(spark, tables_dir, "courses"))
    steps = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert steps and not any("user_id" in line for line in steps)
    assert engagement.engagement_rollup(table(spark, tables_dir, "lesson_views").limit(0), table(spark, tables_dir, "courses")).collect() == []


def check(rows, views):
    values = {}
    for r in first_delivery(views, same=MART_VIEW_COLUMNS).select("lesson_id", "watch_seconds").collect():
        values.setdefault(r.lesson_id, []).extend([] if r.watch_seconds is None else [r.watch_seconds])
    assert {r.lesson_id: r.n for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        ranked = np.sort(values[r.lesson_id])
        for got, rank in ((r.p50, 0.5), (r.p90, 0.9)):
            if r.n == 0:
                assert got is None
                continue
            low, high = np.searchsorted(ranked, got, "left") + 1, np.searchsorted(ranked, got, "right")
            assert low <= high and low - max(1, 0.01 * r.n) <= rank * r.n <= high + max(1, 0.01 * r.n)


@pytest.mark.parametrize("loads", [1, 3])
def test_quantiles_stay_within_their_error(spark, tmp_path, loads):
    views = table(spark, os.path.join(data_dir(), "sf0.001"), "lesson_views")
    part = F.pmod(F.dayofyear("load_dttm"), F.lit(loads))
    first = [views.where(part == n) for n in range(loads)]
    for n, rows in [*enumerate(first), (0, first[0])]:  # the first load once more
        mart = engagement.load_watch_time(spark, str(tmp_path), rows, f"load-{n}")
    check(mart.collect(), views)


def test_one_view_in_each_load(spark):
    views = spark.createDataFrame([(1, s) for s in range(2000)] + [(2, None), (3, 7)], "lesson_id bigint, watch_seconds int")
    one_each = views.withColumn("load", F.monotonically_increasing_id())
    states = one_each.groupBy("lesson_id", "load").agg(
        F.count("watch_seconds").alias("n"), F.kll_sketch_agg_bigint(F.col("watch_seconds").cast("bigint"), engagement.SKETCH_K).alias("sketch"))
    got = {r.lesson_id: (r.n, r.p50, r.p90) for r in engagement.read_watch_time_quantiles(states).collect()}
    assert abs(got[1][1] - 1000) <= 20 and abs(got[1][2] - 1800) <= 20
    assert got[1][0] == 2000 and got[2] == (0, None, None) and got[3] == (1, 7.0, 7.0)
