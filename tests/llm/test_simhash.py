"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from martkit.llm import simhash

SCHEMA = "doc_id bigint, text string, component_id string"


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits=4):
    """Component ids of ``{id: fingerprint}`` by comparing all pairs."""
    of = {i: i for i in prints}

    def top(i):
        while of[i] != i:
            i = of[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((top(i), top(j)))
                of[b] = a
    return {i: top(i) for i in ids}


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \t\n", "One", "a b c", "A b\tc d", "É É é e e f g", "x " * 300, "one two three four five six"]
    for t in texts:
        assert simhash.fingerprint(t.encode() if t is not None else None) % 2**64 == slow_fingerprint(t)


def test_long_text_is_hashed_in_chunks(monkeypatch):
    text = " ".join(str(i * 7919 % 1000) for i in range(500)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize(("max_bits", "spare", "bucket_rows"), [(4, 2, 4096), (4, 2, 3), (4, 3, 4096), (3, 2, 3), (2, 1, 2)])
def test_links_join_the_same_groups_as_all_pairs(spark, max_bits, spare, bucket_rows):
    rng = random.Random(5)
    prints = {}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 12))):
            prints[len(prints)] = base
            for b in rng.sample(range(64), rng.randint(0, 3)):
                base ^= 1 << b
    signed = np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(zip(prints, signed, strict=True)), "id bigint, fingerprint bigint")
    found = simhash._group_ids(rows, max_bits, spare, bucket_rows)
    got = {r.id: r.component_id for r in rows.join(found, "fingerprint").collect()}
    assert got == slow_groups(prints, max_bits)


def odd_documents():
    """Made-up texts: copies, near copies, empty and null texts, a repeated row and a missing id."""
    words = [f"w{i}" for i in range(400)]
    near = [*words[:399], "other"]
    return [(1, " ".join(words), "x"), (2, " ".join(near), None), (3, " ".join(words).upper(), "x"), (4, "", "x"),
            (5, None, "x"), (6, "short one", "x"), (6, "short one", "x"), (None, "no id here", "x")]


def test_groups_of_documents(spark):
    found = simhash.near_duplicate_groups(spark.createDataFrame(odd_documents(), SCHEMA))
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    prints = {i: slow_fingerprint(t) for i, t, _ in odd_documents() if i}
    want = [(i, slow_groups(prints)[i]) for i, _, _ in odd_documents() if i] + [(None, None)]
    assert got == sorted(want, key=str)
    assert slow_groups(prints)[2] == 1 and slow_groups(prints)[5] == 4


def test_first_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).coalesce(1)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 6, None]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(none).collect() == []
    assert simhash.drop_near_duplicates(none).collect() == []
