"""Quality rules with thresholds that follow each language and source.

Fixed cut-offs suit one kind of text.  Here a document is compared with its own group: mergeable
quantile sketches of a few ratios are built per language and source, and a document fails if a
ratio lies far outside the middle half of its group.  A group with few documents uses the merged
sketches of its language, or of all documents.  Two plain rules, on length and on repetition,
come first; documents that fail them shape no threshold.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.session import table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

#: Ratios, and the least spread that counts as normal in any group.  Those of repetition are so
#: small that a group without any has bounds well below the plain rule.
RATIOS = {
    "symbols": ("n_symbols / n_words", 0.05),
    "word_length": ("word_chars / n_words", 1.0),
    "dup_lines": ("n_dup_lines / n_lines", 0.12),
    "repeats": ("n_repeat_words / n_words", 0.12),
}


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The figures of ``COUNTS`` for one whole text.

    Words are runs of characters other than ASCII white space, and lines without a word don't
    count.  A repeated word is one in any three-word window that the text has twice or more.
    """
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
        _, windows, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
        again = times[windows] > 1
        for at in range(3):
            repeated[at:len(words) - 2 + at] |= again
    letters = len(b"".join(words).decode())
    return (len(words), letters, len(text) - len(text.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), int(repeated.sum()))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``COUNTS`` and ``base_failed``, replacing others of their names."""

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], list(COUNTS))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*COUNTS, "base_failed")]
    counted = docs.withColumn("_counts", counts(F.col(text).cast("binary"))).select(*kept, "_counts.*")
    return counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def thresholds(counted: DataFrame, lang: str = "lang", source: str = "source", fence: float = 3.0,
               least_docs: int = 100) -> DataFrame:
    """``(lang, source, low_<ratio>, high_<ratio>, ...)`` for each group of documents.

    The bounds lie ``fence`` times the spread of the middle half below and above it.  A group of
    fewer than ``least_docs`` documents takes the bounds of its language, and a language of
    fewer takes those of all documents.
    """
    sketches = [F.kll_sketch_agg_double(F.expr(ratio)).alias(name) for name, (ratio, _) in RATIOS.items()]
    groups = saved(counted.where("not base_failed").groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
                   .agg(F.count("*").alias("n"), *sketches), "quantile-sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATIOS]

    def bounds(level: str, least_docs: int = least_docs) -> Column:
        parts = []
        for name, (_, least) in RATIOS.items():
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(high - low, F.lit(least)) * fence
            parts += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
        return F.when(F.col("n") >= least_docs, F.struct(*parts)).alias(level)

    by_lang = groups.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n"), *merged).select("_lang", bounds("by_lang"))
    overall = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *merged).select(bounds("all", 1)).first()["all"]
    if overall is None:
        return groups.select("lang", "source", *[F.lit(None).cast("double").alias(f"{end}_{name}") for name in RATIOS for end in ("low", "high")])
    overall = F.struct(*[F.lit(v).alias(k) for k, v in overall.asDict().items()])
    found = groups.select("lang", "source", bounds("own")).join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    return found.select("lang", "source", F.coalesce("own", "by_lang", overall).alias("bounds")).select("lang", "source", "bounds.*")


def judge(counted: DataFrame, lang: str = "lang", source: str = "source", **options: float) -> DataFrame:
    """Add ``kept``: the document passes the plain rules and lies within its group's thresholds.

    Null languages and sources are groups of their own.  An empty table stays empty.
    """
    limits = saved(thresholds(counted, lang, source, **options), "thresholds")
    limits = limits.select(F.struct("*").alias("_limits"))
    inside = reduce(Column.__and__, [F.expr(ratio).between(F.col(f"_limits.low_{name}"), F.col(f"_limits.high_{name}"))
                                     for name, (ratio, _) in RATIOS.items()])
    same = F.col(lang).eqNullSafe(F.col("_limits.lang")) & F.col(source).eqNullSafe(F.col("_limits.source"))
    verdict = F.when(F.col("base_failed"), F.lit(False)).otherwise(F.coalesce(inside, F.lit(True)))
    return counted.drop("kept").join(limits, same, "left").withColumn("kept", verdict).drop("_limits")


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    judged = judge(saved(with_counts(docs).drop("text"), "text-counts"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lang", "source")
