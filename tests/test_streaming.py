"""Streaming jobs drain to the batch result, and a restart from the checkpoint neither loses
nor repeats anything."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from martkit.operators.dedup import first_delivery
from martkit.plans import marts, orders
from martkit.streaming import orders as order_streams
from martkit.streaming import views as view_streams
from tests.conftest import data_dir

VIEW_SCHEMA = ("view_id bigint, user_id bigint, lesson_id bigint, course_id bigint, "
               "viewed_at timestamp_ntz, view_date date, watch_seconds int, device string, "
               "batch_id int, load_dttm timestamp_ntz")


def land(df, folder, order_col):
    df.coalesce(1).sortWithinPartitions(order_col).write.parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_view_stream_equals_batch_after_restart(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "odd", "lesson_views.parquet"))
    cut = dt.datetime(2024, 4, 1)
    root, landing, ckpt = str(tmp_path / "wh"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    writers = {"daily": view_streams.daily_views_writer, "stats": view_streams.lesson_stats_writer}
    land(views.where(F.col("load_dttm") < cut), f"{landing}/a", "load_dttm")
    view_streams.start_views_stream(spark, view_streams.file_stream(spark, landing, VIEW_SCHEMA),
                                    root, ckpt, writers).awaitTermination()
    land(views.where(F.col("load_dttm") >= cut), f"{landing}/b", "load_dttm")
    view_streams.start_views_stream(spark, view_streams.file_stream(spark, landing, VIEW_SCHEMA),
                                    root, ckpt, writers).awaitTermination()
    fact = view_streams.read_fact(spark, root)
    assert rows(fact) == rows(first_delivery(views).select(*view_streams.FACT_COLUMNS))
    batch_daily = marts.read_daily_views(marts.daily_view_partials(first_delivery(views)))
    assert rows(marts.read_daily_views(view_streams.read_mart(spark, root, "daily"))) == rows(batch_daily)
    batch_stats = marts.read_lesson_stats(marts.lesson_stat_states(first_delivery(views)))
    assert rows(marts.read_lesson_stats(view_streams.read_mart(spark, root, "stats"))) == rows(batch_stats)


def test_replayed_micro_batch_is_idempotent(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet"))
    root = str(tmp_path / "wh")
    writers = {"daily": view_streams.daily_views_writer}
    view_streams.process_batch(spark, views, 0, root, writers)
    view_streams.process_batch(spark, views, 0, root, writers)
    assert view_streams.read_fact(spark, root).count() == views.select("view_id").distinct().count()
    total = view_streams.read_mart(spark, root, "daily").agg(F.sum("total_views")).first()[0]
    assert total == views.select("view_id").distinct().count()


def test_micro_batch_is_worked_out_once_for_all_its_tables(spark, tmp_path):
    """Rows of the batch are read for its dates and for its new views, not again for each table."""
    views = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet"))
    root, cut = str(tmp_path / "wh"), dt.datetime(2024, 4, 1)
    writers = {"daily": view_streams.daily_views_writer, "stats": view_streams.lesson_stats_writer}
    view_streams.process_batch(spark, views.where(F.col("load_dttm") < cut), 0, root, writers)
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    late = views.where(F.col("load_dttm") >= cut)
    view_streams.process_batch(spark, late.mapInPandas(counted, late.schema), 1, root, writers)
    assert 0 < read.value <= 2 * late.count()


def test_popularity_from_the_stream_equals_batch(spark, tmp_path):
    """Also with views delivered again in a later micro-batch, and with one micro-batch replayed."""
    tables = os.path.join(data_dir(), "sf0.001")
    views, lessons, courses = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("lesson_views", "lessons", "courses"))
    root, cut = str(tmp_path / "wh"), dt.datetime(2024, 4, 1)
    early, late = views.where(F.col("load_dttm") < cut), views.where(F.col("load_dttm") >= cut)
    again = early.limit(50).withColumn("load_dttm", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    for epoch, batch in ((0, early), (1, late.unionByName(again)), (1, late.unionByName(again))):
        view_streams.process_batch(spark, batch, epoch, root, {"popularity": view_streams.popularity_writer(tables)})
    expected = marts.read_popularity(marts.popularity_states(first_delivery(views), lessons, courses))
    assert rows(marts.read_popularity(view_streams.read_mart(spark, root, "popularity"))) == rows(expected)


def test_order_routes_stream(spark, tmp_path):
    feed = spark.read.parquet(os.path.join(data_dir(), "odd", "shop_orders.parquet"))
    root, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    schema = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema.fields)
    half = dt.datetime(2024, 4, 1)
    for name, part in (("a", feed.where(F.col("updated_at") <= half)),
                       ("b", feed.where(F.col("updated_at") > half))):
        land(part, f"{landing}/{name}", "updated_at")
        source = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing)
        order_streams.start_route_stream(source, root, ckpt).awaitTermination()
    got = order_streams.read_sinks(spark, root).select(*feed.columns, "route")
    assert rows(got) == rows(orders.route_orders(feed))


def test_viewer_sketches_from_the_stream_are_close(spark, tmp_path):
    views = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "lesson_views.parquet"))
    root = str(tmp_path / "wh")
    writers = {"sketch": view_streams.viewer_sketch_writer}
    cut = dt.datetime(2024, 4, 1)
    view_streams.process_batch(spark, views.where(F.col("load_dttm") < cut), 0, root, writers)
    view_streams.process_batch(spark, views.where(F.col("load_dttm") >= cut), 1, root, writers)
    est = {r.lesson_id: r.approx_unique_users
           for r in marts.read_viewer_sketches(view_streams.read_mart(spark, root, "sketch")).collect()}
    exact = {r.lesson_id: r.n for r in views.groupBy("lesson_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
