"""Removing passages that also stand elsewhere, byte by byte.

A suffix array finds repeated strings by sorting all suffixes, but it has a row for each byte.
Here, as in the difference-cover construction, only some positions are sorted, chosen so that two
copies of a string always have such positions at the same places: of all strings of a given
length inside the sought one, the one with the smallest name.  Names are built from triples:
three names of shorter strings make the name of a longer one.

The positions around a sampled one are judged together.  If the whole stretch stands elsewhere,
they are repeated; if its sampled string does not, they are not.  Only where neighbours in name
order share their sampled string but not the whole stretch, which happens at the edges of copies,
the stretch goes on to the next round, in which more positions are sampled, and the last round
takes every position that is left.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.session import table

#: In each round, one of so many neighbouring positions is sampled at least.
ROUNDS = (161, 17, 1)
SLICE = 1 << 19
PLACE_BITS = np.uint64(21)
ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each position."""
    if length == 1:
        return (data + np.uint64(1)) * ODD[0]
    third = -(-length // 3)
    short = _names(data, third)
    n, middle = len(data) - length + 1, (length - third) // 2
    mixed = short[:n] * ODD[0] + short[middle:middle + n] * ODD[1]
    mixed ^= mixed >> np.uint64(29)
    mixed += short[length - third:length - third + n]
    mixed *= ODD[2]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sampled(texts: list[bytes], length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of positions ``(first, end, name)`` at which strings of ``length`` bytes share a sampled string.

    Positions count through all texts, of at most ``1 << PLACE_BITS`` bytes together.
    """
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    names = _names(data, length - width + 1)
    least = names >> PLACE_BITS << PLACE_BITS | np.arange(len(names), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    at = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)  # a string must not run from one text into the next
    np.add.at(inside, np.cumsum(sizes) - sizes, 1)
    np.add.at(inside, np.cumsum(sizes) - (length - 1), -1)
    at[np.cumsum(inside[:len(at)]) == 0] = -1
    edges = np.flatnonzero(np.diff(at, prepend=-2, append=-2))
    kept = at[edges[:-1]] >= 0
    first, end = edges[:-1][kept], edges[1:][kept]
    return first, end, names[at[first]].view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[bytes, int, int, bytes]]]:
    """Texts ``(key, at, begin, text)`` in groups of bounded size; long texts in overlapping parts."""
    held, size = [], 0
    for batch in batches:
        for key, at, text in zip(*batch.columns, strict=True):
            key, at, text = key.as_py(), at.as_py(), text.as_py()
            for begin in range(0, len(text) - length + 1, SLICE):
                held.append((key, at, begin, text[begin:begin + SLICE + length - 1]))
                size += len(held[-1][3])
                if size >= SLICE:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _judge(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """``(key, at, first, end, repeated, open)``: stretches of ``pieces(key, at, text)`` that are repeated or to be split."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _parts(batches, length):
            keys, at, begin, texts = zip(*parts, strict=True)
            first, end, name = sampled(list(texts), length, width)
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            own = np.searchsorted(ends, first, side="right")
            shift = np.array(begin) - ends + [len(t) for t in texts]
            whole = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (end + length - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(own)), pa.array(np.array(at)[own]), pa.array(first + shift[own]),
                                              pa.array(end + shift[own]), pa.array(name), pa.array(np.array(whole, np.uint64).view(np.int64))],
                                             ["key", "at", "first", "end", "name", "whole"])

    rows = pieces.select("key", "at", "text").mapInArrow(stretches, "key binary, at bigint, first bigint, end bigint, name bigint, whole bigint")
    shared = rows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    rows = saved(rows.join(shared, "name", "left_semi"), "shared-stretches")
    place = F.struct("key", "at", "first")
    equal = saved(rows.groupBy("name", "whole").agg(F.count("*").alias("n"), F.min(place).alias("one")), "equal-stretches")
    several = equal.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1")
    equal = equal.join(several, "name", "left").where("n > 1 or kinds > 1")
    # Of equal stretches, one stands for all in the next round.
    judged = rows.join(equal, ["name", "whole"]).select("key", "at", "first", "end", (F.col("n") > 1).alias("repeated"),
                                                        (F.col("kinds").isNotNull() & (place == F.col("one"))).alias("open"))
    return saved(judged.where("repeated or open"), "judged-stretches")


def repeated_spans(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``(key, spans)``: where texts hold strings of ``length`` bytes that start anywhere else too.

    ``key`` stands for a text, see :func:`text_key`; texts without repeats have no row.  ``spans``
    lists ranges ``(start, end)`` of bytes in any order, which may overlap.
    """
    pieces = docs.select(text_key(text).alias("key"), F.lit(0).cast("long").alias("at"), F.col(text).cast("binary").alias("text"))
    pieces, found = pieces.where(F.octet_length("text") >= length), []
    for width in (min(w, length) for w in ROUNDS):
        judged = _judge(pieces, length, width)
        found.append(judged.where("repeated").select("key", (F.col("at") + F.col("first")).alias("start"),
                                                     (F.col("at") + F.col("end") + (length - 1)).alias("end")))
        if width > 1:
            left = judged.where("open").groupBy("key", "at").agg(F.collect_set(F.struct("first", "end")).alias("left"))
            cut = F.transform("left", lambda s: F.struct((F.col("at") + s["first"]).alias("at"), F.substring(
                "text", (s["first"] + 1).cast("int"), (s["end"] - s["first"] + (length - 1)).cast("int")).alias("text")))
            pieces = saved(pieces.join(left, ["key", "at"]).select("key", F.explode(cut).alias("piece")).select("key", "piece.*"), "open-stretches")
    return reduce(DataFrame.unionByName, found).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def text_key(text: str) -> Column:
    """Twelve bytes that stand for a text."""
    return F.substring(F.unhex(F.md5(F.col(text).cast("binary"))), 1, 12)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Add ``removed`` and ``kept`` to each document.

    ``removed`` lists the ranges ``(start, end)`` of bytes covered by a string of ``length`` bytes
    that also starts elsewhere, in the same document or another; they neither touch nor overlap.
    ``kept`` is the rest as ``binary``, as a cut may fall inside a character.  Nothing is spared: of
    two copies, both go.  A null text counts as empty, repeated rows are copies of each other, and
    columns named ``removed`` or ``kept`` are replaced.
    """
    @F.arrow_udf("struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for data, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            removed: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            edges = [0, *(e for r in removed for e in r), len(data)]
            rows.append({"removed": [{"start": a, "end": b} for a, b in removed],
                         "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        return pa.array(rows, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("removed", "kept")]
    rows = docs.select(F.struct(*columns).alias("doc"), text_key(text).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    joined = rows.join(repeated_spans(docs, text, length), "key", "left")
    return joined.select("doc", cut("text", "spans").alias("cut")).select("doc.*", "cut.*")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without its repeated passages."""
    docs = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
