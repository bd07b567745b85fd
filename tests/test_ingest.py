"""Landed-file validators against a plain-Python statement of the rules, file round trips,
REST page handling and the source dispatcher."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from martkit.sources import files, rest
from tests.conftest import data_dir


def int_text(s):
    """Integer text rule: trimmed, optional sign, ASCII digits, within bigint."""
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def csv_expected(lines):
    """Expected CSV validation of (file_name, line_no, content) rows, by the validation rules."""
    out = []
    by_file = {}
    for f, n, c in lines:
        by_file.setdefault(f, []).append((n, c))
    for f, rows in by_file.items():
        rows.sort()
        header = [h.strip() for h in next(csv.reader([rows[0][1]]))]
        for n, c in rows[1:]:
            if c == "":
                continue
            fields = next(csv.reader([c]))
            rec = dict(zip(header, fields))
            uid_raw, age_raw = rec.get("user_id", ""), rec.get("age", "")
            uid, age = int_text(uid_raw), int_text(age_raw)
            ok = uid is not None and age is not None
            out.append((f, n, uid if ok else None, rec.get("name", ""), age if ok else None,
                        uid_raw, age_raw, None if ok else "invalid_numeric_value"))
    return sorted(out, key=repr)


def json_int(obj, key):
    if key not in obj:
        return None, "missing_required_field"
    v = obj[key]
    if v is None or isinstance(v, (list, dict)):
        return None, "invalid_type"
    if isinstance(v, bool):
        return int(v), None
    if isinstance(v, int):
        return (v, None) if -(2 ** 63) <= v < 2 ** 63 else (None, "invalid_numeric_value")
    if isinstance(v, float):
        return int(v), None
    r = int_text(v)
    return (r, None) if r is not None else (None, "invalid_numeric_value")


def strict_loads(text):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_nan(_):
        raise ValueError("NaN")

    return json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_nan)


def jsonl_expected(lines):
    out = []
    for f, n, c in lines:
        try:
            obj = strict_loads(c)
        except ValueError:
            out.append((f, n, None, None, None, c.strip(), "invalid_json"))
            continue
        if not isinstance(obj, dict):
            out.append((f, n, None, None, None, c.strip(), "invalid_type"))
            continue
        uid, e1 = json_int(obj, "user_id")
        age, e2 = json_int(obj, "age")
        e3 = None if "name" in obj else "missing_required_field"
        err = e1 or e2 or e3
        if err:
            out.append((f, n, None, None, None, c.strip(), err))
        else:
            out.append((f, n, uid, obj["name"], age, None, None))
    return sorted(out, key=repr)


def test_read_lines_numbers_every_physical_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\n\nthird\n" + "x\n" * 5000)
    (tmp_path / "b.txt").write_text("only\n")
    lines = files.read_lines(spark, str(tmp_path)).collect()
    a = sorted((r.line_no, r.content) for r in lines if r.file_name.endswith("a.txt"))
    assert a[:3] == [(1, "first"), (2, ""), (3, "third")]
    assert [n for n, _ in a] == list(range(1, 5004))
    assert [(r.line_no, r.content) for r in lines if r.file_name.endswith("b.txt")] == [(1, "only")]


def test_csv_and_json_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 'Doe, "Jr"', 3, "f"), (2, "Ёлка", 4, "f")],
                               "user_id bigint, name string, age bigint, file_name string")
    files.write_csv(df, str(tmp_path / "csv"), ["user_id", "name", "age"])
    back = spark.read.csv(str(tmp_path / "csv"), header=True, escape='"').collect()
    assert sorted((r.user_id, r.name) for r in back) == [("1", 'Doe, "Jr"'), ("2", "Ёлка")]
    files.write_json_arrays(df.withColumn("element", F.col("user_id")), str(tmp_path / "json"),
                            "file_name", "element")
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "json").glob("part-*"))
    assert "Ёлка" in text and json.loads(text)[0]["user_id"] == 1


def test_parquet_read_pushes_filter_and_columns(spark):
    path = os.path.join(data_dir(), "sf0.001", "learners.parquet")
    df = files.read_parquet_where(spark, path, ["user_id", "name", "age"], F.col("age") >= 30)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,30)]" in plan
    assert "ReadSchema: struct<user_id:bigint,name:string,age:int>" in plan


def test_parquet_footer_counts(spark):
    path = os.path.join(data_dir(), "sf0.001", "lesson_views.parquet")
    meta = files.parquet_file_metadata(spark, path).collect()
    assert sum(r.num_rows for r in meta) == spark.read.parquet(path).count()
    assert {r.num_columns for r in meta} == {10}


def test_pages(spark):
    # Fetched pages are made up for the test.
    ts = "2024-05-01 00:00:0{}"
    rows = [("/s/1/orders", 1, ts.format(1), 200, '{"orders": [{"order_id": 1, "user_id": 2, "status": "new", "amount": 3}]}'),
            ("/s/1/orders", 2, ts.format(1), 500, None),
            ("/s/1/orders", 2, ts.format(2), 200, '{"orders": [{"order_id": 2, "user_id": 2, "status": "x", "amount": 1.5}]}'),
            ("/s/1/orders", 3, ts.format(1), 200, '{"orders": []}'),
            ("/s/1/orders", 4, ts.format(1), 200, '{"orders": [{"order_id": 9}]}'),
            ("/s/2/orders", 2, ts.format(1), 200, '{"orders": [{"order_id": 7}]}')]
    pages = spark.createDataFrame(rows, "endpoint string, page int, fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    got = sorted((r.endpoint, r.page, r.order_id, r.amount) for r in rest.orders_from_pages(pages).collect())
    assert got == [("/s/1/orders", 1, 1, 3), ("/s/1/orders", 2, 2, None)]
    posts = [("/b/1/posts", 1, ts.format(1), 200, '[{"userId": 5, "id": "17", "title": "t"}, {"id": "x1"}]'),
             ("/b/1/posts", 2, ts.format(1), 429, "slow down")]
    pages = spark.createDataFrame(posts, "endpoint string, page int, fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    assert sorted((tuple(r) for r in rest.posts_from_pages(pages).collect()), key=repr) == \
        sorted([("/b/1/posts", 1, None, None, None), ("/b/1/posts", 1, 17, 5, "t")], key=repr)
    assert rest.failed_fetches(pages, "ARRAY").count() == 1


def test_fetch_pages_with_injected_transport(spark):
    def transport(endpoint, page, timeout):
        # A made-up service: two pages of posts, then an empty page; page 9 fails.
        if page == 9:
            raise TimeoutError("no answer")
        body = json.dumps([{"userId": 1, "id": page * 10, "title": f"p{page}"}] if page <= 2 else [])
        return 200, body

    requests = spark.createDataFrame([("/b/1/posts", p) for p in (1, 2, 3, 9)], "endpoint string, page int")
    pages = rest.fetch_pages(requests, transport)
    got = sorted((r.page, r.http_status) for r in pages.collect())
    assert got == [(1, 200), (2, 200), (3, 200), (9, 0)]
    assert sorted(r.post_id for r in rest.posts_from_pages(pages).collect()) == [10, 20]


def test_read_source_dispatch(spark, tmp_path):
    from martkit.sources import dispatch

    (tmp_path / "u.csv").write_text('user_id,name\n1,"A, B"\n')
    (tmp_path / "u.jsonl").write_text('{"user_id": 2, "name": "C"}\n')
    (tmp_path / "u.json").write_text('[\n {"user_id": 3, "name": "D"}\n]\n')
    df = dispatch.read_many(spark, [("csv", str(tmp_path / "u.csv")), ("jsonl", str(tmp_path / "u.jsonl")),
                                    ("json", str(tmp_path / "u.json"))], ["user_id", "name"])
    assert sorted((str(r.user_id), r.name) for r in df.collect()) == [("1", "A, B"), ("2", "C"), ("3", "D")]
    with pytest.raises(ValueError):
        dispatch.read_source(spark, "xml", str(tmp_path))


def test_read_lines_across_many_splits(spark, tmp_path):
    # A file cut into many splits still gets consecutive 1-based line numbers.
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 40001)]
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = files.read_lines(spark, str(tmp_path / "big.txt"))
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.content) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines, start=1))


def test_array_elements_keep_their_text():
    assert rest.element_texts('[{"id": 1.0}, "a"]') == ['{"id": 1.0}', '"a"']
    assert rest.element_texts(' { "page" : 1 , "orders" : [ 1e2 ,null, {"a":1,"a":2} , "\\u00e9" ] } ') == ["1e2", "null", '{"a":1,"a":2}', '"\\u00e9"']
    assert rest.element_texts('{"orders": [1], "orders": [2, [3 , 4]]}') == ["2", "[3 , 4]"]
    assert rest.element_texts("[]") == []
    for body in (None, "", "[1] x", "[1,]", "[NaN]", '{"orders": {}}', "7", '{"a": [1]}', "[" * 100_000):
        assert rest.element_texts(body) is None


def test_bodies_are_split_once_and_few_at_a_time(spark):
    # Made-up fetches: two elements, an empty array, a failure.
    at = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame([("e", 1, at, 200, "[1, 2]"), ("e", 2, at, 200, "[]"), ("e", 3, at, 500, "[1]")], rest.PAGE_SCHEMA)
    rows = rest.element_rows(rest.page_elements(pages))
    assert sorted((r.page, r.element_no, r.element_json) for r in rows.collect()) == [(1, 1, "1"), (1, 2, "2")]
    steps = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "EvalPython" in line]
    assert len(steps) == 1 and "BatchEvalPython" in steps[0]
