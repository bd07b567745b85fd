"""Mixing: targets, quotas and whole results on small sources."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import mixing
from martkit.llm.running import running_totals
from martkit.llm.text import word_count

SCHEMA = "doc_id bigint, source string, text string, target string"


def made_up(spark):
    """Made-up documents: a hot source, a tiny one, none named, empty and null texts, a repeated row."""
    rows = [(i, "a", "w " * (i % 50), "x") for i in range(600)] + [(1000 + i, "b", " one  two\tthree ", None) for i in range(5)]
    rows += [(2000, None, "x " * 400, "x"), (2001, None, None, "x"), (2002, "", "", "x"), (1, "a", "w ", "x")]
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", word_count("text"))


def test_targets_share_all_words():
    assert mixing.share_targets({"a": 100, "b": 100}, {"a": 3, "b": 1}) == {"a": 150, "b": 50}
    assert mixing.share_targets({"a": 1000, "b": 10, None: 0}, {"a": 1, "b": 5, None: 9}) == {"a": 980, "b": 30, None: 0}


def test_dealt_blocks_are_exact_quotas():
    dealt = mixing.deal_blocks([1000, 10, 0, 337], 7, np.random.default_rng(1))
    assert np.sum(dealt, axis=0).tolist() == [1000, 10, 0, 337]
    assert {sum(s) for s in dealt} <= {192, 193}


def test_mix_takes_each_target_exactly(spark):
    docs = made_up(spark)
    weights = mixing.cyclic_weights(docs)
    assert weights == {"": 5, "a": 2, "b": 1, None: 5}
    mixed = mixing.mix(docs, weights, key=("doc_id", "text"), shards=5, blocks=500)
    rows = mixed.collect()
    assert mixed.columns == ["doc_id", "source", "text", "size", "source_size", "target", "taken", "copies"]
    assert len(rows) == docs.count()
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in weights}
    targets = mixing.share_targets(sizes, weights)
    for s in weights:
        assert sum(r.taken for r in rows if r.source == s) == round(targets[s])
        assert {(r.source_size, r.target) for r in rows if r.source == s} == {(sizes[s], targets[s])}
    assert all(r.taken <= 3 * r.size and r.taken == sum(c.words for c in r.copies) for r in rows)
    words = Counter()
    for r in rows:
        words.update({c.shard: c.words for c in r.copies})
    assert sorted(words) == list(range(5)) and max(words.values()) < 1.3 * min(words.values())
    again = mixing.mix(docs.repartition(3), weights, key=("doc_id", "text"), shards=5, blocks=500)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))

    copies = mixing.mixed_documents(mixed).withColumn("n", word_count("text"))
    assert copies.agg(F.sum("n")).first()[0] == sum(r.taken for r in rows)


def test_documents_are_taken_whole(spark):
    rows = [(i, s, "w " * n, "x") for i, (s, n) in enumerate([("a", 100), ("b", 100), ("b", 100), ("b", 100)])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", word_count("text"))
    for weights, want in (({"a": 13, "b": 27}, {"a": 100, "b": 300}), ({"a": 17, "b": 23}, {"a": 200, "b": 200}), ({"a": 1, "b": 9}, {"b": 400})):
        whole = mixing.whole_documents(mixing.mix(docs, weights))
        copies = mixing.mixed_documents(whole).withColumn("n", word_count("text")).collect()
        assert {r.n for r in copies} == {100}
        assert {s: sum(r.n for r in copies if r.source == s) for s in {r.source for r in copies}} == want
        assert whole.agg(F.sum("taken")).first()[0] == sum(want.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA).withColumn("size", F.lit(1))
    assert mixing.mix(none, {}).collect() == []


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals(spark, by):
    rows = spark.range(500).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"))
    got = running_totals(rows, "h", {"before": F.col("id"), "rank": F.lit(1)}, by).collect()
    for r in got:
        earlier = [x.id for x in got if x.h < r.h and (not by or x.g == r.g)]
        assert (r.before, r.rank) == (sum(earlier), len(earlier))
