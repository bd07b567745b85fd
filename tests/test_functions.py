"""Column functions on small hand-made rows, including odd ones (nulls, padding, overflow)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import dates, hashing, validation
from martkit.functions.dates import months_between_boundaries, parse_mixed_date, week_start_sunday
from martkit.plans import quality


def one_column(spark, values, name="x", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_strict_rules(spark):
    ids = {"007": True, "99999999999": True, "1.0": False, "12\n": False, "": False,
           None: False, "-5": False, " 12": False, "١٢": False}
    df = one_column(spark, list(ids)).select("x", validation.is_ascii_digits("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == ids
    ages = {"0": True, "120": True, "121": False, "25.0": False, None: False, "00123": False,
            "２５": False}
    df = one_column(spark, list(ages)).select("x", validation.is_int_in_range("x", 0, 120).alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == ages
    emails = {"a@": True, "@example.com": False, None: False, "": False, "ab": False}
    df = one_column(spark, list(emails)).select("x", validation.is_basic_email("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == emails
    dates = {"2024-02-29": True, "2023-02-30": False, "2024-2-3": False, "0000-01-01": False,
             "2024-13-01": False, "01.02.2023": False, "2024-01-15 ": False, None: False}
    df = one_column(spark, list(dates)).select("x", validation.is_calendar_date("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == dates


def test_pattern_rules(spark):
    df = spark.createDataFrame(
        [("12", "121", "", "2023-02-30"), (None, None, None, None), ("12\n", "1", "x", "2024-01-01\n")],
        "user_id string, age string, email string, registration_date string")
    rows = df.select(*[c.alias(n) for n, c in validation.pattern_user_flags().items()]).collect()
    assert tuple(rows[0]) == (True, True, True, True)
    assert tuple(rows[1]) == (None, None, False, None)
    assert tuple(rows[2]) == (False, True, True, False)


def test_email_and_uuid_expressions(spark):
    emails = {"a.b+c@x-y.example.org": True, "a@": False, " a@b.cd": False, "a@b.c": False,
              None: None}
    df = one_column(spark, list(emails)).select("x", validation.is_email_address("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == emails
    ids = {"123e4567-e89b-12d3-a456-426614174000": True, "123E4567-E89B-12D3-A456-426614174000": True,
           "123e4567e89b12d3a456426614174000": False, "undefined": False, None: None}
    df = one_column(spark, list(ids)).select("x", validation.is_uuid("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == ids


def test_bounded_casts(spark):
    df = spark.createDataFrame(
        [("4294967295", "255"), ("4294967296", "256"), ("-1", "-7"), (" 1", "+3"), (None, None),
         ("00012", "99999999999")], "user_id string, age string")
    rows = quality.raw_value_casts(df).collect()
    got = [(r.user_id_u32, r.age_u8_or_zero, r.age_i32_or_default) for r in rows]
    assert got == [(4294967295, 255, 255), (None, 0, 256), (None, 0, -7), (None, 0, -1),
                   (None, 0, -1), (12, 0, -1)]


def test_mixed_dates(spark):
    cases = {"2024-2-3": dt.date(2024, 2, 3), "01.02.2023": dt.date(2023, 2, 1),
             "20240115": dt.date(2024, 1, 15), "2024-01-15T10:11:12": dt.date(2024, 1, 15),
             "15/01/2024": dt.date(2024, 1, 15), " 2024-01-15\t": dt.date(2024, 1, 15),
             "2023-02-30": None, "0000-01-01": None, "2024-13-01": None, "abc": None, None: None}
    df = one_column(spark, list(cases)).select("x", parse_mixed_date("x").alias("d"))
    assert {r.x: r.d for r in df.collect()} == cases


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
                                (dt.date(2024, 3, 3), dt.date(2023, 12, 31))], "a date, b date")
    rows = df.select(months_between_boundaries("a", "b").alias("m"),
                     week_start_sunday("a").alias("w")).collect()
    assert [(r.m, r.w) for r in rows] == [(1, dt.date(2024, 1, 28)), (-3, dt.date(2024, 3, 3))]


def test_payload_fields_defaults(spark):
    # Payloads below are made up for the test.
    rows = [(1, "quiz_submit", '{"lesson_id": 5, "score": 7.5, "passed": true, "answers": [1, 2]}'),
            (2, "quiz_submit", '{"lesson_id": "5", "score": "7", "passed": "yes", "answers": [1, "2"]}'),
            (3, "page_view", None), (4, "page_view", "[1, 2]"), (5, "error", '{"lesson_id": 5'),
            (6, "quiz_submit", '{"lesson_id": null, "score": 3, "answers": []}')]
    df = spark.createDataFrame(rows, "event_id bigint, event_type string, payload string")
    got = {r.event_id: (r.lesson_id, r.score, r.passed, list(r.answers))
           for r in quality.payload_fields(df).collect()}
    assert got == {1: (5, 7.5, True, [1, 2]), 2: (0, 0.0, False, []), 3: (0, 0.0, False, []),
                   4: (0, 0.0, False, []), 5: (0, 0.0, False, []), 6: (0, 3.0, False, [])}


def test_quiz_answer_summary(spark):
    rows = [(1, "quiz_submit", '{"answers": [3, 0, 3, 5]}'), (1, "quiz_submit", '{"answers": [3, 0, 3, 5]}'),
            (2, "quiz_submit", '{"answers": []}'), (3, "quiz_submit", '{"answers": [1, "x"]}'),
            (4, "quiz_start", '{"answers": [1]}')]
    df = spark.createDataFrame(rows, "event_id bigint, event_type string, payload string")
    got = {r.event_id: r for r in quality.quiz_answer_summary(df).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.n_answers, one.sorted_answers, one.sorted_desc, one.distinct_answers,
            one.has_zero, one.all_in_range, one.first_above_two) == \
        (4, [0, 3, 3, 5], [5, 3, 3, 0], [0, 3, 5], True, False, 3)
    assert (got[2].n_answers, got[2].all_in_range, got[2].first_above_two) == (0, True, None)


def test_fingerprint_laws(spark):
    rows = [(1, "ab", None), (2, None, "ab"), (3, "", None), (4, None, None), (5, "ab", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    fp = {r.id: r.f for r in df.select("id", hashing.fingerprint("a", "b").alias("f")).collect()}
    assert fp[1] == fp[5]
    assert len({fp[1], fp[2], fp[3], fp[4]}) == 4


def test_email_digests_ignore_case_and_padding(spark):
    df = spark.createDataFrame([(1, " User@Example.COM\t"), (2, "user@example.com"), (3, None)],
                               "user_id bigint, email string")
    got = {r.user_id: (r.email_sha256, r.email_md5) for r in quality.email_pseudonyms(df).collect()}
    assert got[1] == got[2]
    assert got[1][1] == "b58996c504c5638798eb6b511e6f49af"
    assert got[3] == (None, None)


def test_lesson_codes(spark):
    df = spark.createDataFrame([(1, "Intro [ABC-123] to  joins"), (2, "no code [abc-1] here"),
                                (3, "[X-99999999999] big")], "lesson_id bigint, title string")
    got = {r.lesson_id: tuple(r)[1:] for r in quality.lesson_codes(df).collect()}
    assert got == {1: ("ABC-123", "ABC", 123, 4), 2: (None, None, None, 4),
                   3: ("X-99999999999", "X", None, 2)}


def test_approx_distinct_is_close(spark):
    from martkit.plans.reports import approx_distinct
    df = spark.range(0, 50000).select((F.col("id") % 3).alias("k"), (F.col("id") % 20000).alias("v"))
    got = {r.k: r.est for r in approx_distinct(df, "k", "v", "est").collect()}
    for k in range(3):
        exact = len({i % 20000 for i in range(k, 50000, 3)})
        assert abs(got[k] - exact) <= 0.05 * exact
