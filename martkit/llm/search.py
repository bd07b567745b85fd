"""The best documents for each query text, by a tree of term vectors.

Documents are read once and keep only the terms that some query has.  Each task orders these
terms by how many documents have them and sorts its documents by the resulting vectors, so that
documents with the same frequent terms share a path of a tree.  A node knows the highest count of
each term and the shortest document below it, and thus the highest score that any of them can
reach.  The tree is searched depth first; a branch is left out for the queries whose best
documents so far are all better than that.

Queries are a stated set, handled in blocks of ``BLOCK``.  Every task returns at most the best
documents of its own for each query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martkit.llm.staging import saved
from martkit.session import table

#: Runs of ASCII letters, digits and non-ASCII characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK = 64
TREE_ROWS = 2048
LEAF_ROWS = 16


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def weight(df: int, docs: int) -> int:
    """The weight of a term that ``df`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))


def _vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``(doc_id, n, terms, counts, docs)``: the query terms of each document, by their numbers.

    Each task adds a row without a ``doc_id`` that sums up its documents: ``docs`` of them have a
    term, ``n`` is the number of their terms, ``counts`` in how many of them each term stands.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: k for k, t in enumerate(vocabulary)}
        having, total, some = np.zeros(len(number), np.int64), 0, 0
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text.as_py())
                counts = Counter(found)
                known = [t for t in counts if t in number] if len(counts) < len(number) else [t for t in number if t in counts]
                rows.append((len(found), [number[t] for t in known], [counts[t] for t in known]))
                having[rows[-1][1]] += 1
                total, some = total + len(found), some + bool(found)
            n, which, counts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(which, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64())), pa.nulls(len(rows), pa.int64())], names)
        present = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.array([total]), pa.array([present], pa.list_(pa.int32())),
                                          pa.array([having[present]], pa.list_(pa.int64())), pa.array([some])], names)

    names, id_type = ["doc_id", "n", "terms", "counts", "docs"], to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n bigint, terms array<int>, counts array<bigint>, docs bigint")


class _Best:
    """The best documents so far of each query: scores and ids, best first."""

    def __init__(self, queries: int, top: int):
        self.top, self.rows = top, [[] for _ in range(queries)]
        self.least = np.ones(queries)  # a document needs this score at least

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        new = [(-int(s), i) for s, i in zip(scores, ids, strict=True) if s >= self.least[query]]
        if new:
            self.rows[query] = sorted(self.rows[query] + new)[:self.top]
            if len(self.rows[query]) == self.top:
                self.least[query] = -self.rows[query][-1][0]


def _gain(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that stands so often in a document of such a relative length adds, before its weight."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length)


def _search(counts: np.ndarray, length: np.ndarray, ids: list, weights: np.ndarray, best: _Best) -> None:
    """Search one tree of documents (rows) by their terms (columns, most frequent first).

    Rows are sorted by which terms they have, so a node is a run of rows with a common path, and
    its two branches are the rows with and without the next term on which they differ.
    """
    has = counts > 0
    order = np.argsort(np.packbits(has, axis=1).view(f"S{-(-has.shape[1] // 8)}").ravel(), kind="stable")
    has, counts, length, ids = has[order], counts[order], length[order], [ids[k] for k in order]
    open_nodes = [(0, len(ids), np.arange(len(weights)))]
    while open_nodes:
        a, b, queries = open_nodes.pop()
        reach = weights[queries] @ _gain(counts[a:b].max(0), length[a:b].min())
        queries = queries[reach >= best.least[queries]]
        if not len(queries):
            continue
        differ = has[a] != has[b - 1]
        if b - a > LEAF_ROWS and differ.any():
            split = a + int(np.searchsorted(has[a:b, differ.argmax()], True))
            open_nodes += [(a, split, queries), (split, b, queries)]
            continue
        for at in range(a, b, LEAF_ROWS):
            rows = slice(at, min(at + LEAF_ROWS, b))
            scores = _gain(counts[rows], length[rows, None]) @ weights[queries].T
            for k in np.flatnonzero((scores >= best.least[queries]).any(0)):
                best.add(queries[k], scores[:, k], ids[rows])


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored.  A term adds more to the score the rarer it is, the more often it stands in the
    document and the shorter the document is; repeated terms of an item count each time.  Only
    scores above 0 count, and equal ones are ranked by ``doc_id``.  Null texts have no terms.
    Repeated rows of ``docs`` are ranked each, those of ``items`` once; empty tables give an empty
    result.  The items are held by every task.
    """
    queries = items.select("item_id", "text").distinct().collect()
    id_types = [d.schema[c].dataType.simpleString() for d, c in ((items, "item_id"), (docs, "doc_id"))]
    queries = [(q["item_id"], Counter(terms(q["text"]))) for q in queries]
    vocabulary = sorted({t for _, counts in queries for t in counts})
    vectors = saved(_vectors(docs, vocabulary), "term-vectors")

    # One row for each task, and one for each term of the items.
    totals = vectors.where("docs is not null")
    n_docs, n_terms = totals.agg(F.sum("docs"), F.sum("n")).first()
    found = totals.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts")).collect()
    column = {term: k for k, (term, _) in enumerate(sorted(found, key=lambda r: (-r[1], r[0])))}
    rarity = {term: weight(df, n_docs) for term, df in found}
    number = {t: k for k, t in enumerate(vocabulary)}

    blocks = []
    for at in range(0, len(queries), BLOCK):
        block = [{number[t]: k for t, k in counts.items() if number[t] in column} for _, counts in queries[at:at + BLOCK]]
        used = sorted({t for q in block for t in q}, key=column.__getitem__)
        blocks.append((at, used, np.array([[q.get(t, 0) * rarity[t] for t in used] for q in block], float).reshape(len(block), len(used))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(len(weights), top) for _, _, weights in blocks]
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                rows = batch.slice(at, TREE_ROWS)
                length = 25 + 75 * rows["n"].to_numpy() * n_docs // n_terms
                of_row = np.repeat(np.arange(len(rows)), rows["terms"].value_lengths().to_numpy())
                which, counts = (rows[c].flatten().to_numpy() for c in ("terms", "counts"))
                ids = rows["doc_id"].to_pylist()
                for (_, used, weights), found in zip(blocks, best, strict=True):
                    if used:
                        place = np.full(len(vocabulary), -1)
                        place[used] = np.arange(len(used))
                        own = place[which] >= 0
                        matrix = np.zeros((len(rows), len(used)), np.int64)
                        matrix[of_row[own], place[which[own]]] = counts[own]
                        _search(matrix, length, ids, weights, found)
        rows = [(at + q, i, -s) for (at, _, _), found in zip(blocks, best, strict=True) for q, r in enumerate(found.rows) for s, i in r]
        yield pa.RecordBatch.from_pylist([dict(zip(("query", "doc_id", "score"), r, strict=True)) for r in rows], found_schema)

    found_schema = pa.schema([("query", pa.int64()), ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("score", pa.int64())])
    names = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(queries)], f"query bigint, item_id {id_types[0]}")
    candidates = vectors.where("docs is null and n > 0").select("doc_id", "n", "terms", "counts").mapInArrow(
        run, f"query bigint, doc_id {id_types[1]}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
