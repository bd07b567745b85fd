"""Repeated passages against comparing all strings, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from martkit.llm.repeats import remove_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    result = []
    for d in data:
        covered = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                covered[p:p + length] = b"\1" * length
        spans = len([1 for p, c in enumerate(covered) if c and (p == 0 or not covered[p - 1])])
        result.append((sum(covered), spans, bytes(b for b, c in zip(d, covered, strict=True) if not c)))
    return result


@pytest.mark.parametrize("length", [200, 30])
def test_equals_comparing_all_strings(spark, length):
    draw = random.Random(3)
    words = [f"word{n}" for n in range(400)] + ["é", "日本語", "\n", "  "]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passages = [text(draw.randint(3, 60)) for _ in range(12)]
    texts = [" ".join(draw.choice(passages) if draw.random() < 0.4 else text(draw.randint(1, 40)) for _ in range(draw.randint(0, 8))) for _ in range(80)]
    for t in texts[:20]:  # near copies, each with a word of its own
        changed = t.split(" ")
        changed[draw.randrange(len(changed))] = f"own{draw.random()}"
        texts.append(" ".join(changed))
    texts += [None, "", "x" * (length - 1), "ab" * length, "y" * (length + 1), "y" * 10, texts[0], texts[0], passages[0] + "end", "end" + passages[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, removed int").repartition(3)
    got = {r.doc_id: (sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert remove_repeats(docs).collect() == []
