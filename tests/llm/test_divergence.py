"""Differences between sources against counting with plain Python, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from martkit.llm import divergence


def brute_force(docs, least_docs=3, smoothing=5, top=4):
    counts, df = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        df[lang or ""].update(set(found))
    rows = set()
    for lang in df:
        kept = [t for t, n in df[lang].items() if n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + smoothing) // (sum(c[k] for k in kept) + smoothing * len(kept)) for t in kept}
        whole = share(sum(sources.values(), Counter()))
        for s, c in sources.items():
            own = share(c)
            parts = {"pair": [(-sum(abs(own[t] - share(d)[t]) for t in kept), o) for o, d in sources.items() if o != s],
                     "term": [(whole[t] - own[t], t) for t in kept if c[t] and own[t] > whole[t]]}
            for part, found in parts.items():
                ranked = sorted(found, key=lambda f: (f[0], f[1].encode()))[:top if part == "term" else None]
                rows |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


def test_equals_counting(spark):
    draw = random.Random(2)
    words = ["a", "A", "bee", "Über", "über", "É", "naïve", "x-y", "don't", "\x00", "1a2", "日本", "\U0001F600z", "rare"]
    docs = [(" ".join(draw.choices(words, [draw.random() for _ in words], k=draw.randint(0, 30))), draw.choice(["en", "de", None]),
             draw.choice(["s1", "s2", "s3", None])) for _ in range(150)]
    docs += [(None, "fr", "s1"), ("", "fr", "s2"), ("only once", "it", "s1"), ("long " * 300_000, "en", "s1")] + [("same row", "en", "s2")] * 5
    rows = spark.createDataFrame([(*d, 0) for d in docs], "text string, lang string, source string, rank int").repartition(3)
    got = [tuple(r) for r in divergence.divergences(rows, least_docs=3, top=4).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(docs)


def test_shares_are_exact():
    n, total = np.array([7, 10**12 + 3, 5 * 10**14]), np.array([9, 3 * 10**12 + 1, 10**15 + 7])
    assert divergence._share(n, total).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(n, total, strict=True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.divergences(docs).collect() == []
