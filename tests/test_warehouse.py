"""Warehouse loads on small hand-made tables: SCD1/SCD2/CDC, upsert, high-water mark,
partition refresh, compaction, staging and the layered users flow."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from martkit.operators.dedup import first_delivery
from martkit.plans import learners, marts, orders, warehouse
from martkit.session import table
from martkit.sources import tables
from tests.conftest import data_dir

T = dt.datetime
DIM = "user_id bigint, name string, email string, age int, registration_date date, country string"
CHANGES = ("change_seq bigint, op string, user_id bigint, name string, email string, age int, "
           "registration_date date, changed_at timestamp_ntz, received_at timestamp_ntz")


def change(seq, op, uid, name, at, received=None):
    return (seq, op, uid, name, None, None, None, at, received or at)


def test_scd2_versions(spark):
    dim = spark.createDataFrame([(1, "A", None, None, None, "DE")], DIM)
    ch = spark.createDataFrame([
        change(1, "update", 1, "A", T(2024, 2, 1)),          # same values: nothing
        change(2, "update", 1, "B", T(2024, 3, 1)),
        change(2, "update", 1, "B", T(2024, 3, 1), T(2024, 3, 5)),  # re-delivery
        change(3, "delete", 1, None, T(2024, 4, 1)),
        change(4, "insert", 1, "B", T(2024, 5, 1)),          # reopens after a delete
        change(5, "insert", 2, "N", T(2024, 2, 2)),          # only in the feed
    ], CHANGES)
    hist = warehouse.scd2(dim, ch, T(2024, 1, 1)).orderBy("user_id", "valid_from").collect()
    got = [(r.user_id, r.name, r.valid_from, r.valid_to, r.is_current) for r in hist]
    assert got == [(1, "A", T(2024, 1, 1), T(2024, 3, 1), False),
                   (1, "B", T(2024, 3, 1), T(2024, 4, 1), False),
                   (1, "B", T(2024, 5, 1), None, True),
                   (2, "N", T(2024, 2, 2), None, True)]


def test_cdc_latest_change_wins_whatever_the_arrival(spark):
    dim = spark.createDataFrame([(1, "A", "a@x", 3, None, "DE"), (2, "B", None, None, None, "FR")], DIM)
    ch = spark.createDataFrame([
        change(1, "insert", 1, "X", T(2024, 1, 1)),
        change(3, "delete", 1, None, T(2024, 1, 3)),
        change(2, "update", 1, "Y", T(2024, 1, 2), T(2024, 1, 9)),   # arrives late
        change(4, "update", 3, None, T(2024, 1, 4)),                  # new user, null name
    ], CHANGES)
    got = {r.user_id: (r.name, r.country) for r in warehouse.cdc_apply(dim, ch).collect()}
    assert got == {2: ("B", "FR"), 3: (None, None)}
    again = warehouse.cdc_apply(warehouse.cdc_apply(dim, ch), ch)
    assert sorted(map(tuple, again.collect()), key=repr) == \
        sorted(map(tuple, warehouse.cdc_apply(dim, ch).collect()), key=repr)
    scd1 = {r.user_id: r.name for r in warehouse.scd1(dim, ch).collect()}
    assert scd1 == {1: "Y", 2: "B", 3: None}


def test_upsert_is_idempotent(spark):
    schema = "order_id bigint, status string, updated_at timestamp_ntz, amount bigint"
    target = spark.createDataFrame([(1, "new", T(2024, 1, 1), 5), (2, "new", T(2024, 1, 1), 7)], schema)
    delta = spark.createDataFrame([(2, "paid", T(2024, 1, 2), 7), (2, "new", T(2024, 1, 1), 7),
                                   (3, "new", T(2024, 1, 3), None)], schema)
    order = ["updated_at", "status", "amount"]
    once = warehouse.upsert(target, delta, "order_id", order)
    twice = warehouse.upsert(once, delta, "order_id", order)
    expected = [(1, "new", T(2024, 1, 1), 5), (2, "paid", T(2024, 1, 2), 7), (3, "new", T(2024, 1, 3), None)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_high_water_mark(spark):
    src = spark.createDataFrame([(1, T(2024, 1, 1)), (2, T(2024, 1, 2)), (2, T(2024, 1, 2)),
                                 (3, T(2024, 1, 3))], "id int, load_dttm timestamp_ntz")
    target = src.where(F.col("id") == 1)
    new = warehouse.append_after_high_water_mark(target, src, "load_dttm")
    assert sorted(r.id for r in new.collect()) == [2, 2, 3]
    assert warehouse.append_after_high_water_mark(src, src, "load_dttm").count() == 0
    assert warehouse.append_after_high_water_mark(None, src, "load_dttm").count() == 4


def test_refresh_drops_dates_that_became_empty(spark, tmp_path):
    name = "mart_with_emptied_dates"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    earlier = spark.createDataFrame([(10, d1, 1), (10, d2, 5), (11, d3, 2)],
                                    "lesson_id bigint, view_date date, total_views bigint")
    warehouse.create_daily_views(spark, name, str(tmp_path / "mart"), earlier)
    views = spark.createDataFrame([(1, 10, d1), (2, 10, d1), (3, 11, d3), (4, 12, d3)],
                                  "view_id bigint, lesson_id bigint, view_date date")
    for _ in range(2):
        warehouse.refresh_partitions(spark, name, str(tmp_path / "mart"), views, [d1, d2])
        assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == {f"view_date={d1}", f"view_date={d3}"}
        got = sorted(tuple(r) for r in spark.table(name).select(
            "lesson_id", "view_date", "total_views").collect())
        assert got == [(10, d1, 2), (11, d3, 2)]


def test_compaction_keeps_reads_and_is_idempotent(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "odd", "lesson_views.parquet"))
    partials, compacted = str(tmp_path / "partials"), str(tmp_path / "compacted")
    marts.write_loads(marts.daily_view_partials(first_delivery(views)), partials, "backfill")
    before = sorted(map(tuple, warehouse.read_compacted(spark, partials, compacted).collect()))
    warehouse.compact_partials(spark, partials, compacted)
    first = sorted(map(tuple, warehouse.read_compacted(spark, partials, compacted).collect()))
    warehouse.compact_partials(spark, partials, compacted)
    second = sorted(map(tuple, tables.read_current(spark, compacted).where("load_id is null")
                        .select("lesson_id", "view_date", "total_views").collect()))
    assert before == first == second
    assert sum(r[2] for r in first) == views.select("view_id").distinct().count()


def test_loads_after_a_compaction_count_whatever_their_batches(spark, tmp_path):
    views = first_delivery(spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet")))
    partials, compacted = str(tmp_path / "partials"), str(tmp_path / "compacted")
    newer = F.col("view_id") % 2 == 0
    marts.write_loads(marts.daily_view_partials(views.where(newer)), partials, "first")
    warehouse.compact_partials(spark, partials, compacted)
    marts.write_loads(marts.daily_view_partials(views.where(~newer)), partials, "second")
    plain = sorted(map(tuple, warehouse.read_compacted(spark, partials, str(tmp_path / "none")).collect()))
    for _ in range(2):
        assert sorted(map(tuple, warehouse.read_compacted(spark, partials, compacted).collect())) == plain
        warehouse.compact_partials(spark, partials, compacted)


def test_compaction_deals_no_rows_by_load(spark, tmp_path):
    partials, compacted = str(tmp_path / "partials"), str(tmp_path / "compacted")
    rows = spark.range(1000).selectExpr("id AS lesson_id", "DATE '2024-01-01' AS view_date", "1L AS total_views")
    marts.write_loads(rows, partials, "backfill")
    warehouse.compact_partials(spark, partials, compacted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        read = warehouse.read_compacted(spark, partials, compacted)
        assert "hashpartitioning(load_id" not in read._jdf.queryExecution().executedPlan().toString()
        assert read.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_loads_survive_an_empty_start(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet"))
    fact = str(tmp_path / "fact")
    warehouse.append_fact_views(spark, fact, views.limit(0))
    warehouse.append_fact_views(spark, fact, views)
    warehouse.append_fact_views(spark, fact, views)
    assert spark.read.parquet(fact).count() == views.select("view_id").distinct().count()
    raw = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "users_raw.parquet"))
    first = raw.agg(F.min("batch_id")).first()[0]
    bad = raw.withColumn("user_id", F.when(F.col("batch_id") > first, F.col("user_id")).otherwise("x"))
    assert warehouse.run_users_flow(spark, str(tmp_path / "wh"), bad, [first]).collect() == []
    assert warehouse.run_users_flow(spark, str(tmp_path / "wh"), bad, [first + 1]).count() > 0


def test_backfill_with_any_number_of_later_loads(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet"))
    cuts = [T(2024, 2, 1), T(2024, 3, 1), T(2024, 5, 1)]
    found = [sorted(map(tuple, warehouse.backfill_then_incremental(spark, str(tmp_path / str(n)), views, *c).collect()))
             for n, c in enumerate([cuts, [T(2020, 1, 1)], [T(2030, 1, 1)]])]
    assert found[0] == found[1] == found[2] and found[0]


def test_staging_splits_every_row_once(spark):
    raw = spark.read.parquet(os.path.join(data_dir(), "odd", "users_raw.parquet"))
    staged = warehouse.stage_users(warehouse.validate_user_flags(raw))
    assert warehouse.clean_users(staged).count() + warehouse.quarantined_users(staged).count() == raw.count()
    # Made-up landed row with an id beyond int: quarantined as out of range.
    odd = spark.createDataFrame([("3000000000", "n", "30", "a@b", "2024-01-01", T(2024, 1, 1), 0, "crm")],
                                raw.schema)
    row = warehouse.stage_users(warehouse.validate_user_flags(odd)).first()
    assert (row.error_reason, row.user_id) == ("user_id_out_of_range", None)


def test_users_flow_rerun_changes_nothing(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "users_raw.parquet"))
    ids = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    root = str(tmp_path / "wh")
    warehouse.run_users_flow(spark, root, raw, ids[:10])
    first = warehouse.run_users_flow(spark, root, raw, ids[10:])
    again = warehouse.run_users_flow(spark, root, raw, ids[10:])
    direct = warehouse.latest_users(warehouse.clean_users(warehouse.stage_users(
        warehouse.validate_user_flags(raw))))
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(first) == rows(again) == rows(direct)
    for layer in ("raw", "stage", "core", "mart"):
        assert os.path.isdir(os.path.join(root, layer))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_core_users_after_each_batch(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir(), "odd", "users_raw.parquet"))
    ids = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    warehouse.run_users_flow(spark, str(tmp_path), raw, ids)
    for last in (ids[0], ids[len(ids) // 2], ids[-1]):
        so_far = warehouse.stage_users(warehouse.validate_user_flags(raw.where(F.col("batch_id") <= last)))
        assert rows_of(warehouse.users_after(spark, str(tmp_path), last)) == rows_of(warehouse.latest_users(warehouse.clean_users(so_far)))


def test_states_are_no_more_than_lessons_and_users(spark):
    views = spark.createDataFrame([(n, n * 1_000_003, n % 3, 1, T(2024, 1, 1), 0) for n in range(300)],
                                  "view_id bigint, user_id bigint, lesson_id bigint, course_id bigint, viewed_at timestamp_ntz, batch_id int")
    assert marts.lesson_stat_states(views).count() == 300
    titles = [spark.createDataFrame([], f"{key} bigint, title string") for key in ("lesson_id", "course_id")]
    states = marts.popularity_states(views, *titles)
    assert states.count() == 303
    assert {(r.total_views, r.unique_users) for r in marts.read_popularity(states).collect()} == {(100, 100)}


def test_completion_mart_for_any_runs(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    inputs = [table(spark, folder, t) for t in ("enrollments", "learners", "courses", "lessons", "lesson_views")]
    whole = rows_of(marts.course_completion(*inputs))
    for n, runs in enumerate([[T(2020, 1, 1)], [T(2030, 1, 1)], [T(2024, 2, 1), T(2024, 4, 1)]]):
        for until in [*runs, None]:
            got = marts.refresh_course_completion(spark, str(tmp_path / str(n)), *inputs, until=until)
        assert rows_of(got) == whole
    version = tables.current_version(spark, str(tmp_path / "0" / "mart"))
    marts.refresh_course_completion(spark, str(tmp_path / "0"), *inputs)
    assert tables.current_version(spark, str(tmp_path / "0" / "mart")) == version


def test_revenue_moves_with_its_orders(spark, tmp_path):
    """Made-up order that changes its day, its state and its amount from load to load."""
    schema = "order_id bigint, status string, amount bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    loads = [[(1, " Paid ", 10, T(2024, 1, 1), T(2024, 1, 1)), (2, "new", None, T(2024, 1, 2), T(2024, 1, 2))],
             [(1, "refund", -10, T(2024, 1, 3), T(2024, 1, 4))], []]
    for load in loads:
        orders.load_daily_revenue(spark, str(tmp_path), spark.createDataFrame(load, schema))
    assert rows_of(orders.read_daily_revenue(spark, str(tmp_path))) == [
        (dt.date(2024, 1, 2), 1, 0, 0, 0, 0), (dt.date(2024, 1, 3), 1, 0, 0, -10, -10)]


def test_erasing_again_erases_nothing(spark, tmp_path):
    folder = os.path.join(data_dir(), "odd")
    names = ("learners", "users_raw", "learner_changes")
    before = {t: table(spark, folder, t) for t in names}
    gone = learners.deleted_learners(before["learner_changes"])
    first = learners.erase_learners(spark, str(tmp_path), before, gone).collect()
    after = {t: tables.read_current(spark, f"{tmp_path}/{t}") for t in names}
    again = learners.erase_learners(spark, str(tmp_path), after, gone).collect()
    assert sum(r.erased_rows for r in first) > 0
    assert [(r.table_name, r.kept_rows, 0) for r in first] == [tuple(r) for r in again]
