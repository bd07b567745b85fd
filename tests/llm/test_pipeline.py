"""The corpus pipeline over the smallest tables and the odd ones."""

from __future__ import annotations

import pytest

from martkit.session import table
from tests.conftest import table_dirs

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_stages_follow_each_other(spark, tables_dir):
    docs = table(spark, tables_dir, "documents")
    ids, counts = {r.doc_id for r in docs.collect()}, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables_dir)
        assert after.columns == docs.columns
        docs = corpus_pipeline.saved(after, "stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.packed_sequences(spark, docs, tables_dir).collect()
    assert {r.doc_id for r in packed} <= ids
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert sum(r.length for r in packed) > 0.9 * 4096 * (max(r.sequence_id for r in packed))


def test_empty_documents(spark):
    tables_dir = table_dirs()[0]
    docs = table(spark, tables_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir)
    assert docs.columns == ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"] and docs.collect() == []
