"""Ranked search against scoring every document, on rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from martkit.llm.search import search


def brute_force(docs, items, top):
    split = [(i, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    df = Counter(t for _, ts in split for t in set(ts))
    found = set()
    for item, text in items:
        query = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = []
        for i, ts in split:
            tf, m = Counter(ts), 25 + 75 * len(ts) * n_docs // max(n_terms, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in query if tf[t]), i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)}
    return found


def test_equals_scoring_every_document(spark):
    draw = random.Random(1)
    words = [f"w{n}" for n in range(60)] + ["Über", "über", "ÉTÉ", "É", "x_y", "A1"]
    text = lambda longest: " ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.randint(0, longest)))
    docs = [(i, text(40)) for i in range(3000)] + [(3000, None), (3001, ""), (3002, "w1 " * 5000), (3003, "w1, w2; W3"), (3004, "w1, w2; W3")]
    items = [(k, text(12)) for k in range(70)] + [(100, None), (101, "unseen"), (102, "w1 w2 w3 w3"), (102, "w1 w2 w3 w3")]
    got = search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, score string").repartition(3),
                 spark.createDataFrame(items, "item_id bigint, text string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs.limit(0), items).collect() == [] == search(docs, items.limit(0)).collect()
    assert search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
