"""Packing: exact round trips of ids and little padding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import packing


def ids_of(text, end=2):
    found = Tokenizer.from_str(packing.word_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return [*found, end]


#: Made-up texts with controls, special strings, odd white space and letters whose lower case is special.
TEXTS = [None, "", "  ", "Hello, world's end", "it'S\tWE'LL\r\n x1y22", "a<|endoftext|>b <|ENDOFTEXT|>", "\x1c a\x1fb \x85 c d",
         "é ́x İstanbul ΣΟΣ K", "你好 привет! \U0001f600​", "word " * 300, "z" * 700]


def test_ids_lie_in_exactly_one_piece(spark):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id int, text string, length int, offset string")
    packed = packing.pack(packing.tokenize(docs, packing.word_tokenizer(), size=64), size=64)
    assert packed.columns == ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    rows = packed.collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate([*TEXTS, TEXTS[3]]):
        parts = sorted(by_doc[i], key=lambda r: r.start)
        joined = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert joined == ids_of(t)
        assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts[:-1]]).tolist()
        assert {r.doc_tokens for r in parts} == {len(joined)}
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0] + [r.length for r in parts[:-1]]).tolist()
        assert sum(r.length for r in parts) <= 64
    whole = {r.sequence_id: r for r in packing.sequences(packed, 64, 9).collect()}
    assert sorted(whole) == list(range(len(by_sequence)))
    for n, parts in by_sequence.items():
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert np.frombuffer(whole[n].ids, "<u4").tolist() == ids + [9] * (64 - len(ids)) and whole[n].used == len(ids)


def test_word_cache_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 2)
    monkeypatch.setattr(packing, "SLICE", 5)
    ids = packing.WordIds(Tokenizer.from_str(packing.word_tokenizer()), True)
    text = b"one two  three\none two threefourfive "
    assert np.frombuffer(ids.of_text(text), "<u4").tolist() == ids_of(text.decode())[:-1]
    assert len(ids.words) <= 2 and len(ids.pieces) <= 2


def test_plain_words_have_the_tokenizers_ids():
    rng = random.Random(8)
    signs = [chr(n) for n in range(33, 591)] + ["'s", "'LL", "<|", "K", "Å", "ẞ", "ab", "EN"] * 20
    words = ["".join(rng.choices(signs, k=rng.randint(1, 9))) for _ in range(20_000)]
    ids, tokenizer = packing._word_ids(packing.word_tokenizer()), Tokenizer.from_str(packing.word_tokenizer())
    assert ids.splits_words
    for w in words:
        assert np.frombuffer(ids.of_text(w.encode()), "<u4").tolist() == tokenizer.encode(w, add_special_tokens=False).ids, w


@pytest.mark.parametrize("seed", range(6))
def test_layouts_hold_every_length_and_waste_little(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 512): rng.randint(1, 10**rng.randint(0, 6)) for _ in range(rng.randint(1, 300))}
    layouts = packing.pack_lengths(counts, 512)
    held = dict.fromkeys(counts, 0)
    for n, layout in layouts:
        assert n > 0 and sum(a * b for a, b in layout.items()) <= 512
        for length, each in layout.items():
            held[length] += n * each
    assert held == counts
    least = max(sum(a * b for a, b in counts.items()) / 512, sum(n for a, n in counts.items() if a > 256))
    assert sum(n for n, _ in layouts) <= 1.25 * least + 1


def test_repeated_rows_and_shared_lengths(spark):
    pieces = spark.range(1000).select(F.lit(7).alias("length"), F.lit(None).cast("string").alias("note"), F.lit(1).alias("offset"))
    packed = packing.pack(pieces, size=64)
    assert packed.columns == ["length", "note", "sequence_id", "offset"]
    places = [(r.sequence_id, r.offset) for r in packed.collect()]
    assert len(set(places)) == 1000 and {o for _, o in places} == set(range(0, 63, 7))
    assert len({s for s, _ in places}) == -(-1000 // 9)


def test_empty_table_and_wrong_lengths(spark):
    assert packing.pack(spark.createDataFrame([], "length int")).collect() == []
    for wrong in (None, 0, 4097):
        with pytest.raises(ValueError, match="must have"):
            packing.pack(spark.createDataFrame([(wrong,)], "length int"))
