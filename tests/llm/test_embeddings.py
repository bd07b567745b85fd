"""Vector groups against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, n_links string"


def slow_groups(vectors, threshold):
    """``{id: (links, smallest id reached)}`` from all pairs."""
    ids = sorted(vectors)
    units = embeddings.unit_rows(np.array([vectors[i] for i in ids]))
    linked = units @ units.T >= threshold
    group = np.array(ids)
    while True:
        low = np.where(linked, group, np.iinfo(np.int64).max).min(axis=1)
        if (low == group).all():
            return {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group, strict=True)}
        group = low


def made_up(seed, n=600, length=8):
    """Made-up vectors: loose clouds, chains of near copies, and exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, length))
    rows = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, length)) * rng.choice([0.01, 0.15, 0.6], n)[:, None]
    rows[rng.integers(0, n, 40)] = rows[0]
    return {int(i): r.tolist() for i, r in zip(rng.permutation(n) * 3, rows.astype(np.float32), strict=True)}


@pytest.mark.parametrize(("cell_rows", "part_rows", "threshold"), [(50, 16_384, 0.95), (50, 40, 0.95), (4096, 100, 0.8), (200, 90, 0.99)])
def test_every_link_is_counted_once(spark, cell_rows, part_rows, threshold):
    vectors = made_up(cell_rows)
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = embeddings.vector_groups(rows, threshold=threshold, cell_rows=cell_rows, part_rows=part_rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == slow_groups(vectors, threshold)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 0.0], "x"), (4, [2.0, 0.1], "x"), (4, [2.0, 0.1], "x"), (5, [1.0, 0.0, 0.0], "x"), (3, [1e-30, 0.0, 0.0], "x"),
            (6, None, "x"), (7, [], "x"), (8, [0.0, 0.0], "x"), (10, [nan, 1.0], "x"), (11, [inf, 1.0], "x"), (12, [None, 1.0], "x"), (None, [1.0, 0.0], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in embeddings.vector_groups(docs).collect()), key=str)
    want = [(9, 2, 4), (4, 2, 4), (4, 2, 4), (5, 1, 3), (3, 1, 3), (None, 0, None)] + [(i, 0, i) for i in (6, 7, 8, 10, 11, 12)]
    assert got == sorted(want, key=str)
    assert sorted(r.vec_id for r in embeddings.drop_near_duplicates(docs).collect()) == [3, 4, 4, 6, 7, 8, 10, 11, 12]


def test_empty_table(spark):
    assert embeddings.vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
