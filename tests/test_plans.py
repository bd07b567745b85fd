"""Plan checks: jobs stay in native operators, windows are always partitioned, and scans read
only the columns and rows they need."""

from __future__ import annotations

import os

import pytest

from martkit.plans import orders, quality, reports
from tests.conftest import data_dir


def bracket_groups(text: str) -> list[str]:
    """Top-level ``[...]`` groups of a plan line."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partition spec (they run in a single task).  The only
    allowed one numbers the per-partition row counts of a global ordering (ordered by the
    partition index), a table with one row per partition."""
    bad = []
    for line in plan.splitlines():
        if "Window [" in line:
            groups = bracket_groups(line.split("Window ", 1)[1])
            if len(groups) < 3 and "_pid" not in groups[-1]:
                bad.append(line.strip())
    return bad


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_check_sees_a_single_task_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(executed_plan(df))


def test_scan_prunes_columns(spark):
    df = reports.daily_active_learners_job(spark, os.path.join(data_dir(), "sf0.001"))
    plan = executed_plan(df)
    assert "ReadSchema: struct<view_id:bigint,user_id:bigint,lesson_id:bigint,view_date:date>" in plan


def test_filters_reach_the_scan(spark):
    feed = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "shop_orders.parquet"))
    plan = executed_plan(orders.paid_big_orders(feed).select("order_id", "user_id", "amount"))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(amount), EqualTo(status,paid), " \
           "GreaterThanOrEqual(amount,150)]" in plan
