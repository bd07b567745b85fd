"""Packing tokenized documents into sequences of equal length with little padding.

Documents are tokenized once and cut into pieces of at most one sequence.  The packing itself
looks only at the histogram of piece lengths, which has as many entries as a sequence has
tokens however many documents there are.  Going from the longest length to the shortest, each
length is added to the emptiest open packs; packs with the same content are one layout with
a count.  The finished layouts say which sequence and offset belong to the first, second, ...
piece of each length, and every piece looks up its own place by its rank.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martkit.llm.staging import saved, shuffle_partitions
from martkit.session import table

CACHED_WORDS = 300_000
RANK_BITS = 48
SLICE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: How the word-level tokenizer splits lower-case text, and the same for plain Latin words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile("[!-~à-öø-ÿß]+")
PLAIN_SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")


#: The columns of a piece of a document.
PIECE = ("start", "length", "doc_tokens", "ids")


class Memo(dict):
    """Values computed when first asked for; starts anew when it holds ``CACHED_WORDS``."""

    def __init__(self, value_of: Callable[[Any], bytes]):
        super().__init__()
        self.value_of = value_of

    def __missing__(self, key: Any) -> bytes:
        value = self.value_of(key)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = value
        return value


class WordIds:
    """Packed ids (little-endian unsigned 32-bit) of texts, word by word.

    The tokenizer drops white space, so a text has the ids of its words.  If it is the word-level
    tokenizer, words of plain Latin letters, digits and signs are put in lower case and split
    here, and only the pieces go to its model: the ids are the same in a third of the time.
    """

    def __init__(self, tokenizer: Tokenizer, splits_words: bool):
        self.tokenizer, self.model, self.splits_words = tokenizer, tokenizer.model, splits_words
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xC0, 0x100)}
        self.pieces, self.words = Memo(self._piece), Memo(self._word)

    def _piece(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece.translate(self.letters))]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.splits_words and "<|" not in text and PLAIN.fullmatch(low := text.lower()):
            return b"".join(map(self.pieces.__getitem__, PLAIN_SPLIT.findall(low)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_text(self, text: bytes) -> bytes:
        """The ids of a whole text, whose words are looked up slice by slice."""
        if self.splits_words and b"<|" not in text:  # special tokens are told by their case
            text = text.lower()
        found, at = [], 0
        while at < len(text):
            space = SPACE.search(text, at + SLICE)
            end = space.start() if space else len(text)
            found.append(b"".join(map(self.words.__getitem__, text[at:end].split())))
            at = end
        return b"".join(found)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    layouts = [s["pattern"].get("Regex") for s in json.loads(tokenizer_json)["pre_tokenizer"].get("pretokenizers", []) if "pattern" in s]
    return WordIds(Tokenizer.from_str(tokenizer_json), layouts == [SPLIT])


def tokenize(docs: DataFrame, tokenizer_json: str, size: int = 4096, end_id: int = 2, text: str = "text") -> DataFrame:
    """Pieces of the tokenized texts: one row per document and piece of at most ``size`` tokens.

    The text column gives way to ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit); columns of
    these names are replaced.  Every document ends with ``end_id``; a null text counts as
    empty and has that id alone.  The tokenizer must drop white space, so that the ids of a
    text are those of its words in order.
    """

    @F.arrow_udf("array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids_of, last, step = _word_ids(tokenizer_json), array("I", [end_id]).tobytes(), 4 * size
        ids, starts, ends, totals, documents = bytearray(), [], [0], [], [0]
        for text in texts:
            begin = len(ids)
            ids += ids_of.of_text(text.as_py() or b"")
            ids += last
            cuts = range(begin, len(ids), step)
            starts += [(at - begin) // 4 for at in cuts]
            ends += [*cuts[1:], len(ids)]
            totals += [(len(ids) - begin) // 4] * len(cuts)
            documents.append(len(starts))
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(ids)])
        columns = [pa.array(starts, pa.int64()), pa.array(np.diff(ends) // 4, pa.int64()), pa.array(totals, pa.int64()), packed]
        return pa.ListArray.from_arrays(pa.array(documents, pa.int32()), pa.StructArray.from_arrays(columns, list(PIECE)))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in PIECE]
    return docs.select(*kept, F.explode(pieces(F.col(text).cast("binary"))).alias("_piece")).select(*kept, "_piece.*")


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Layouts ``(sequences, {length: pieces in each sequence})`` that hold all counted lengths."""
    packs: defaultdict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)  # by tokens used
    used: list[int] = []  # a heap of the keys of packs

    def put(fill: int, n: int, layout: dict[int, int]) -> None:
        if not packs[fill]:
            heapq.heappush(used, fill)
        packs[fill].append((n, layout))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if used and used[0] + length <= size:
                fill = used[0]
                n, layout = packs[fill].pop()
                if not packs[fill]:
                    heapq.heappop(used)
                if n > left:
                    put(fill, n - left, layout)
                taken = min(n, left)
                put(fill + length, taken, layout | {length: layout.get(length, 0) + 1})
                left -= taken
            else:
                each = min(left, size // length)
                put(each * length, left // each, {length: each})
                left %= each
    return [p for fill in sorted(packs) for p in packs[fill]]


def _places(layouts: Iterable[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks: first sequence, pieces in each sequence and first offset."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for n, layout in layouts:
        offset = 0
        for length, each in layout.items():
            rows.append((length << RANK_BITS | ranks[length], sequence, each, offset))
            ranks[length] += n * each
            offset += each * length
        sequence += n
    found = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("key", "sequence", "each", "offset"), found.T.copy(), strict=True))


def _ranked(pieces: DataFrame, length: str) -> DataFrame:
    """``pieces(row, <length>, ...)`` with the rank of each row among those of its length, from 0.

    A length that very many pieces share is counted in as many parts as the session has
    shuffle partitions.
    """
    parts = shuffle_partitions(pieces)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    sizes = saved(pieces.groupBy(length, "part").agg(F.count("*").alias("n")), "length-counts")
    earlier = Window.partitionBy(length).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(length, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(length, "part").orderBy("row")) - 1
    return pieces.withColumn("inside", inside).join(before, [length, "part"]).withColumn("rank", F.col("before") + F.col("inside"))


def pack(pieces: DataFrame, length: str = "length", size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (``bigint``) to pieces of 1 to ``size`` tokens.

    Pieces of a sequence follow each other without gaps from offset 0.  All other columns stay;
    columns of the two names are replaced.  Repeated rows are packed once each.  An empty table
    stays empty; a null length, or one outside 1 to ``size``, is an error.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = saved(pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("piece"), F.col(length).alias("length"),
                               F.monotonically_increasing_id().alias("row")), "pieces")
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if wrong := [n for n in counts if n is None or not 1 <= n <= size]:
        raise ValueError(f"pieces must have 1 to {size} tokens, not {wrong[0]}")
    places = _places(pack_lengths(counts, size))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, key = lengths.to_numpy(), lengths.to_numpy() << RANK_BITS | ranks.to_numpy()
        at = np.searchsorted(places["key"], key, side="right") - 1
        nth, each = key - places["key"][at], places["each"][at]
        columns = (places["sequence"][at] + nth // each, places["offset"][at] + nth % each * n)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["sequence_id", "offset"])

    placed = _ranked(rows, "length").select("piece", place(F.col("length").cast("long"), F.col("rank").cast("long")).alias("place"))
    return placed.select("piece.*", "place.*")


def sequences(packed: DataFrame, size: int = 4096, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, ids, used)``: the packed ids of each sequence, padded to ``size`` tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    padding = np.full(size, pad_id, "<u4").tobytes()
    joined = packed.groupBy("sequence_id").agg(whole.alias("ids"), F.sum("length").alias("used"))
    return joined.withColumn("ids", F.substring(F.concat("ids", F.lit(padding)), 1, 4 * size))


def word_tokenizer() -> str:
    """The word-level BPE tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens; ids are returned as checksums."""
    pieces = tokenize(table(spark, tables_dir, "documents").select("doc_id", "text"), word_tokenizer())
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
