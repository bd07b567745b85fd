"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``max_bits`` bits agree on
all the others, so after cutting the bits into ``max_bits + 2`` blocks they agree on at least
two whole blocks.  Each distinct fingerprint is therefore listed under every pair of blocks,
rows that list the same bits meet, and only their Hamming distance is checked.

Groups of near copies put thousands of fingerprints into one such bucket.  A bucket gives back
a spanning forest of its links, not all pairs, and is held in memory only up to
``bucket_rows`` fingerprints.  The members of fuller buckets are linked exactly through the
values around them instead: two fingerprints within 4 bits of each other have a value within
2 bits of both, so listing those values costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.llm.staging import saved
from martkit.session import table

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of one text as a signed 64-bit number.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.  Every shingle of
    ``shingle`` words counts, repeats included; a shorter text is one shingle, and a text
    without words has fingerprint 0.  A bit is set if more than half of the hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(starts)).tobytes()
    return int.from_bytes(packed, "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 4) -> DataFrame:
    """Add the fingerprint of each whole text as a ``bigint`` column."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(out, of_texts(F.col(text).cast("binary")))


def block_masks(max_bits: int, spare: int = 2) -> list[int]:
    """One mask for each choice of ``spare`` of the ``max_bits + spare`` blocks, as signed numbers."""
    edges = np.linspace(0, BITS, max_bits + spare + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(blocks, spare)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _forest(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a``-``b`` (places in ``values``) as one link from each value to its group's first."""
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root[a] == root[b]).all() and (root[root] == root).all():
            break
    joined = np.flatnonzero(root != np.arange(len(values)))
    return values[joined], values[root[joined]]


def _compare(block: np.ndarray, key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the buckets of rows sorted by bucket: neighbours 1, 2, ... places apart."""
    at, step, found = np.arange(len(value)), 1, []
    while True:
        at = at[at + step < len(value)]
        at = at[(key[at] == key[at + step]) & (block[at] == block[at + step])]
        if not len(at):
            break
        found.append((near := at[np.bitwise_count(value[at] ^ value[at + step]) <= max_bits], near + step))
        step += 1
    if not found:
        return value[:0], value[:0]
    return _forest(value, *(np.concatenate(side) for side in zip(*found, strict=True)))


def _links_of_buckets(batches: Iterator[pa.RecordBatch], max_bits: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` of rows (block, key, value) sorted by bucket.

    Members of a bucket with more than ``bucket_rows`` rows come back with a null ``b``.
    """
    held = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)]
    full = None  # the last bucket that was too full

    def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _compare(*rows, max_bits)], ["a", "b"])

    def alone(values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values), pa.nulls(len(values), pa.int64())], ["a", "b"])

    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        rows = [np.concatenate(x) for x in zip(held, new, strict=True)]
        if full:
            same = (rows[0] == full[0]) & (rows[1] == full[1])
            yield alone(rows[2][same])
            rows = [x[~same] for x in rows]
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) if len(rows[0]) else np.empty(0, bool)
        yield linked([x[~last] for x in rows])
        held = [x[last] for x in rows]
        if len(held[0]) > bucket_rows:
            full = (held[0][0], held[1][0])
            yield alone(held[2])
            held = [x[:0] for x in held]
    yield linked(held)


def _links_by_values_around(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the fingerprints of column ``a``, through the values near them.

    Two fingerprints differ in at most ``max_bits`` bits exactly if some value is within half
    as many bits of one (rounded down) and of the other (rounded up).  Only so many
    fingerprints fit around one value, so each group is small whatever the table's size.
    """
    far = -(-max_bits // 2)
    flips = [(sum(1 << b for b in bits), n <= max_bits // 2) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    masks = np.array([m for m, _ in flips], np.uint64).view(np.int64)
    near = np.array([n for _, n in flips])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_numpy():
                yield pa.RecordBatch.from_arrays([pa.array(value ^ masks), pa.array(near), pa.array(np.full(len(masks), value))],
                                                 ["value", "near", "a"])

    return (prints.select("a").mapInArrow(around, "value bigint, near boolean, a bigint")
            .groupBy("value").agg(F.min(F.when(F.col("near"), F.col("a"))).alias("b"), F.collect_list("a").alias("a"))
            .where("b is not null and size(a) > 1").select(F.explode("a").alias("a"), "b").where("a <> b").distinct())


def fingerprint_links(prints: DataFrame, max_bits: int = 4, spare: int = 2, bucket_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that join the same groups as all pairs within ``max_bits`` bits.

    ``prints`` has distinct fingerprints in column ``fingerprint``.  A larger ``spare`` lists
    each fingerprint more often under longer keys; the links join the same groups.  Two spare
    blocks keep chance meetings rare up to some hundred million fingerprints, three beyond.
    """
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_bits, spare)])
    listed = prints.select(F.posexplode(keys).alias("block", "key"), "fingerprint")
    dealt = listed.repartition("block", "key").sortWithinPartitions("block", "key")
    links = saved(dealt.mapInArrow(lambda rows: _links_of_buckets(rows, max_bits, bucket_rows), "a bigint, b bigint"),
                  "fingerprint-links")
    full = links.where("b is null").select("a").distinct()
    return links.where("b is not null").unionByName(_links_by_values_around(full, max_bits))


def _group_ids(prints: DataFrame, max_bits: int, spare: int, bucket_rows: int) -> DataFrame:
    """``(fingerprint, component_id)`` from ``prints(id, fingerprint)``: the smallest id of each linked group."""
    first = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    groups = connected_components(fingerprint_links(first, max_bits, spare, bucket_rows))
    groups = saved(groups.join(first.withColumnRenamed("fingerprint", "node"), "node"), "fingerprint-groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest")
    return saved(first.join(linked, "fingerprint", "left")
                 .select("fingerprint", F.coalesce("smallest", "first").alias("component_id")), "component-ids")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                          max_bits: int = 4, spare: int = 2, bucket_rows: int = 4096) -> DataFrame:
    """``(<doc_id>, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links reach.  A null text counts as empty; empty
    texts have fingerprint 0 and are linked like any other.  Rows without an id take part but
    never name a group.  An empty table gives an empty result.
    """
    prints = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), shingle=shingle)
    prints = saved(prints.select("id", "fingerprint"), "documents")
    groups = _group_ids(prints, max_bits, spare, bucket_rows)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 4, max_bits: int = 4,
                         spare: int = 2, bucket_rows: int = 4096) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first row of each group stays as it is."""
    rows = with_fingerprint(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), shingle=shingle)
    rows = saved(rows.select("doc", "fingerprint", F.monotonically_increasing_id().alias("id")), "documents")
    prints = rows.select("id", "fingerprint")
    groups = _group_ids(prints, max_bits, spare, bucket_rows)
    later = saved(prints.join(groups, "fingerprint").where("id <> component_id").select("id"), "later-copies")
    return rows.join(later, "id", "left_anti").select("doc.*")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
