"""Quality rules: counts against plain loops, and thresholds that follow their group."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from martkit.llm import quality_rules as rules

SCHEMA = "doc_id int, lang string, source string, text string, kept string"


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_follow_their_definition():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "é É ß", "a a a a", "x\n\nx\n x", "## | a<b> &"]
    texts += ["".join(rng.choice("ab  \n#é\r") for _ in range(rng.randint(1, 200))) for _ in range(50)]
    for t in texts:
        assert rules.text_counts(t.encode() if t is not None else None) == slow_counts(t)


def made_up(spark):
    """Made-up documents of two kinds of sources, with a few broken ones in each."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(900):
        lang, source = ("en", "prose") if i % 3 else ("code", "code")
        body = rng.sample(words, 80)
        if source == "code":
            body = [f"<{w}>|" for w in body]
        if i % 50 == 1:
            body = [f"{w}***###***###" for w in body]
        rows.append((i, lang, source, " ".join(body), "x"))
    rows += [(1000, None, None, " ".join(words[:60]), "x"), (1001, "en", "rare", " ".join(words[:70]), "x"),
             (1002, "en", "rare", "a b c " * 40, "x"), (1003, "en", "prose", None, "x"), (1004, None, "prose", "", "x")]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_each_group_has_its_own_thresholds(spark):
    docs = made_up(spark)
    judged = rules.judge(rules.with_counts(docs))
    assert judged.columns == ["doc_id", "lang", "source", "text", *rules.COUNTS, "base_failed", "kept"]
    rows = judged.collect()
    assert len(rows) == docs.count()
    rejected = {r.doc_id for r in rows if not r.kept}
    assert rejected == {i for i in range(900) if i % 50 == 1} | {1002, 1003, 1004}
    assert {r.doc_id for r in rows if r.base_failed} == {1002, 1003, 1004}


def test_each_ratio_alone_rejects(spark):
    """Made-up documents of distinct words, and one for each ratio that is unusual in it alone."""
    plain = [f"w{i:03}" for i in range(200)]
    lines = [" ".join(plain[i:i + 2]) for i in range(0, 200, 2)]
    odd = {
        "symbols": " ".join(["#" + w[1:] for w in plain[:100]] + plain[100:]),
        "word_length": " ".join(w * 3 for w in plain),
        "dup_lines": "\n".join(f"{w}\nsame" for w in plain),
        "repeats": " ".join(plain[:120] + plain[:36]),
    }
    rows = [(i, "en", "prose", "\n".join(lines), "x") for i in range(300)]
    rows += [(1000 + n, "en", "prose", text, "x") for n, text in enumerate(odd.values())]
    counted = rules.with_counts(spark.createDataFrame(rows, SCHEMA))
    limits = rules.thresholds(counted).first()
    ratios = [F.expr(ratio).alias(name) for name, (ratio, _) in rules.RATIOS.items()]
    for r in counted.where("doc_id >= 1000").select("doc_id", "base_failed", *ratios).collect():
        outside = [name for name in rules.RATIOS if not limits[f"low_{name}"] <= r[name] <= limits[f"high_{name}"]]
        assert not r.base_failed and outside == [list(odd)[r.doc_id - 1000]]
    assert {r.doc_id for r in rules.judge(counted).where("not kept").collect()} == {1000, 1001, 1002, 1003}


def test_empty_table(spark):
    assert rules.judge(rules.with_counts(spark.createDataFrame([], SCHEMA))).collect() == []
