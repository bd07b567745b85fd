"""Scalar helpers whose meaning differs from the nearest Spark built-in."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.functions import scalar
from martkit.operators.stages import chain, python_stage


def test_unsigned_casts(spark):
    df = spark.createDataFrame([("255",), ("256",), ("-1",), ("x",), ("4294967295",)], "s string")
    got = [tuple(r) for r in df.select(scalar.to_unsigned("s", 8), scalar.to_unsigned("s", 32)).collect()]
    assert got == [(255, 255), (None, 256), (None, None), (None, None), (None, 4294967295)]


def test_strings_and_regex(spark):
    df = spark.createDataFrame([("a.b.a.b",)], "s string")
    r = df.select(scalar.replace_one("s", "a", "X").alias("one"),
                  scalar.split_literal("s", ".").alias("parts"),
                  scalar.regex_replace_one("s", "[ab]", "Z").alias("rone"),
                  scalar.regex_extract_first("s", r"b\.(a)").alias("g"),
                  scalar.regex_extract_all("s", r"[ab]").alias("all")).first()
    assert (r.one, r.parts, r.rone, r.g, r.all) == ("X.b.a.b", ["a", "b", "a", "b"], "Z.b.a.b", "a",
                                                     ["a", "b", "a", "b"])


def test_rounding_and_aggregates(spark):
    df = spark.createDataFrame([(0.125, 23 / 40)], "a double, b double")
    r = df.select(scalar.round_half_even("a", 2), scalar.round_half_even("b", 2)).first()
    assert tuple(r) == (0.12, 0.57)
    rows = spark.createDataFrame([(1, None, 9), (1, "x", 5), (1, "y", 1)], "k int, v string, t int")
    r = rows.groupBy("k").agg(scalar.arg_max_skip_null("v", "t").alias("mx"),
                              scalar.arg_min_skip_null("v", "t").alias("mn")).first()
    assert (r.mx, r.mn) == ("x", "y")
    vals = spark.range(1000).select(scalar.random_uint32(7).alias("r")).agg(F.min("r"), F.max("r")).first()
    assert 0 <= vals[0] and vals[1] < 4294967296


def test_python_stages_compose(spark):
    def double(batches):
        for b in batches:
            yield b.assign(id=b["id"] * 2)

    def plus_one(batches):
        for b in batches:
            yield b.assign(id=b["id"] + 1)

    out = python_stage(spark.range(5), chain(double, plus_one), "id long")
    assert sorted(r.id for r in out.collect()) == [1, 3, 5, 7, 9]
