"""Mixing document sources to target weights.

Each source gets a target number of words by its weight, up to a few passes over the source;
what a small source cannot take goes to the others.  A source's documents stand in a fixed
random order, as one line of words that is read from its start, again and again, until the
target is reached.  The line is cut into blocks, and a splitting tree deals the blocks to
output shards: at each node the left half of the shards draws its share of the blocks without
replacement, source by source (a multivariate hypergeometric draw), and the rest goes right.
The drawn numbers are exact quotas; a permutation of each source's blocks decides which blocks
fill them, and a random order inside each shard ends the mix.

The driver handles one row per source and shard.  Everything that grows with the documents is
DataFrame work.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.running import running_totals
from martkit.llm.staging import saved
from martkit.llm.text import first_words, word_count
from martkit.session import table


def share_targets(sizes: dict, weights: dict, passes: float = 3) -> dict:
    """Words to take from each source: all words shared by weight, at most ``passes`` times a source."""
    targets, left = {}, {s: n for s, n in sizes.items() if n > 0 and weights[s] > 0}
    words = float(sum(sizes.values()))
    while left:
        unit = words / sum(weights[s] for s in left)
        full = [s for s in left if unit * weights[s] > passes * left[s]]
        if not full:
            targets |= {s: unit * weights[s] for s in left}
            break
        for s in full:
            targets[s] = float(passes * left.pop(s))
            words -= targets[s]
    return {s: targets.get(s, 0.0) for s in sizes}


def deal_blocks(blocks: list[int], shards: int, draw: np.random.Generator) -> list[list[int]]:
    """How many blocks of each source each shard gets, by halving the shards again and again."""
    if shards == 1:
        return [blocks]
    left = shards // 2
    drawn = draw.multivariate_hypergeometric(blocks, sum(blocks) * left // shards).tolist()
    rest = [n - k for n, k in zip(blocks, drawn, strict=True)]
    return deal_blocks(drawn, left, draw) + deal_blocks(rest, shards - left, draw)


def _quotas(sizes: dict, weights: dict, passes: int, shards: int, blocks: int, seed: int) -> list[tuple]:
    """A row for each source: its size, target, words to take, and how its blocks are dealt."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, weights, passes)
    words = {s: min(round(targets[s]), passes * sizes[s]) for s in order}
    length = max(1, -(-sum(words.values()) // blocks))
    counts = [-(-words[s] // length) for s in order]
    draw = np.random.default_rng(seed)
    dealt = np.cumsum(deal_blocks(counts, shards, draw), axis=0).T.tolist()
    rows = []
    for s, n, edges in zip(order, counts, dealt, strict=True):
        stride = next(k for k in iter(lambda: int(draw.integers(1, max(2, n))), None) if gcd(k, max(1, n)) == 1)
        rows.append((s, sizes[s], targets[s], words[s], length, max(1, n), stride, int(draw.integers(max(1, n))), edges))
    return rows


QUOTAS = ("_source string, source_size bigint, target double, _words bigint, _length bigint, "
          "_blocks bigint, _stride bigint, _shift bigint, _edges array<bigint>")


def mix(docs: DataFrame, weights: dict, source: str = "source", size: str = "size", key: tuple[str, ...] = ("doc_id",),
        passes: int = 3, shards: int = 64, blocks: int = 1 << 16, seed: int = 7) -> DataFrame:
    """Add to each document what the mix takes of it.

    ``weights`` has a positive weight for each source, ``None`` for documents without one.
    New columns, replacing others of their names: ``source_size`` and ``target`` (words of its
    source, and to take from it), ``taken`` (words taken of this document, repeats counted) and
    ``copies``, an array of ``(shard, place, words)``: the document's first ``words`` words stand
    in that shard, which is sorted by ``place``.  Only the last document taken of a source is
    cut.  ``key`` orders the documents; equal keys are told apart by nothing, so rows that
    differ should differ in it.  Documents of size 0 are never taken; an empty table stays so.
    """
    sizes = {r[0]: r[1] for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    if not sizes:
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "taken": F.lit(0).cast("long"),
                                 "copies": F.expr("cast(array() as array<struct<shard: int, place: bigint, words: bigint>>)")})
    quotas = docs.sparkSession.createDataFrame(_quotas(sizes, weights, passes, shards, blocks, seed), QUOTAS)

    rows = docs.drop("source_size", "target", "taken", "copies").withColumn("_order", F.xxhash64(F.lit(seed), *key))
    rows = running_totals(rows, "_order", {"_start": F.col(size)}, by=[source])
    # One row for each source that the caller has weighted.
    rows = rows.join(F.broadcast(quotas), F.col(source).eqNullSafe(F.col("_source")))

    def copy(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("_start")
        block = F.pmod(F.floor(start / F.col("_length")) * F.col("_stride") + F.col("_shift"), F.col("_blocks"))
        shard = F.size(F.filter("_edges", lambda edge: edge <= block))
        words = F.least(F.col(size), F.greatest(F.col("_words") - start, F.lit(0))).cast("long")
        return F.struct(shard.alias("shard"), F.xxhash64(F.col("_order"), turn).alias("place"), words.alias("words"))

    copies = F.filter(F.transform(F.array(*[F.lit(n).cast("long") for n in range(passes)]), copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return (rows.withColumn("copies", copies).withColumn("taken", taken)
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("source_size", "target", "taken", "copies")],
                    "source_size", "target", "taken", "copies"))


def whole_documents(docs: DataFrame, size: str = "size") -> DataFrame:
    """Take the copy that ``mix`` cuts of each source whole or not at all, whichever is nearer to the target."""
    near = F.filter("copies", lambda c: 2 * c["words"] >= F.col(size))
    whole = F.transform(near, lambda c: F.struct(c["shard"].alias("shard"), c["place"].alias("place"), F.col(size).cast("long").alias("words")))
    return docs.withColumns({"copies": whole, "taken": (F.size(whole) * F.col(size)).cast("long")})


def mixed_documents(docs: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """One row per copy that ``mix`` takes, with ``shard`` and ``place``; a cut copy has its first words."""
    rows = docs.select("*", F.explode("copies").alias("_copy"))
    cut = F.when(F.col("_copy.words") < F.col(size), first_words(text, F.col("_copy.words"))).otherwise(F.col(text))
    return rows.withColumns({text: cut, "shard": F.col("_copy.shard"), "place": F.col("_copy.place")}).drop("_copy", "copies")


def cyclic_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = (5, 2, 1)) -> dict:
    """Weights dealt to the sources in turn, by code point, documents without a source last."""
    found = sorted((r[0] for r in docs.select(source).distinct().collect()), key=lambda s: (s is None, s or ""))
    return {s: weights[n % len(weights)] for n, s in enumerate(found)}


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    docs = table(spark, tables_dir, "documents")
    # The texts are read once; all else works on their sizes.
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("digest")), "sizes")
    mixed = mix(sized, cyclic_weights(sized), key=("doc_id", "digest"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
