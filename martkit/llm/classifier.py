"""Text quality by a linear classifier on scaled n-gram indicators.

Each text is a set of hashed words, punctuation runs and word pairs.  An n-gram's indicator is
scaled by the log ratio of its counts in the two classes (the naive Bayes weight), and a linear
model with hinge loss is fitted to the scaled and normalised vectors by dual coordinate descent.

The model is fitted on the driver from a bounded number of labelled documents, ``SAMPLE`` unless
told otherwise, which together have at most ``SAMPLE_FEATURES`` features.  All documents are scored on the executors.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.session import table

BIN_BITS = 18
BINS = 1 << BIN_BITS
SAMPLE = 8_000
SAMPLE_FEATURES = 20_000_000
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    weights: np.ndarray  # of indicators, the naive Bayes scale included
    scale: np.ndarray
    bias: float


def features(text: bytes | None) -> np.ndarray:
    """The distinct n-grams of a whole text as sorted bin numbers.

    Besides single tokens and pairs, two bins tell whether a word stands twice, or three times,
    in a row.
    """
    text = text or b""
    tokens = np.fromiter(map(zlib.crc32, TOKEN.findall(text)), np.uint64)
    words = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    twice = words[1:] == words[:-1]
    rows = np.flatnonzero([twice.any(), (twice[1:] & twice[:-1]).any()]).astype(np.uint64)
    hashes = np.concatenate([tokens, tokens[:-1] * MIX + tokens[1:], rows])
    return np.unique(hashes * MIX >> np.uint64(64 - BIN_BITS)).astype(np.int32)


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, smoothing: float = 20.0, rounds: int = 20) -> Model:
    """Fit the model to feature sets and their labels; a single class, or none, gives a constant."""
    if good.all() or not good.any():
        return Model(np.zeros(BINS, np.float32), np.zeros(BINS, np.float32), 0.0 if not len(good) else 1.0 if good[0] else -1.0)
    counts = np.zeros((2, BINS))
    for x, y in zip(rows, good, strict=True):
        counts[int(y), x] += 1
    of_class = np.array([(~good).sum(), good.sum()])[:, None]
    rates = np.log((counts + smoothing * of_class / len(good)) / of_class)
    scale = rates[1] - rates[0]

    values = [v / max(np.linalg.norm(v), 1e-9) for v in (scale[x] for x in rows)]
    sides, weights, bias = np.where(good, 1.0, -1.0), np.zeros(BINS), 0.0
    duals, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(rows)):
            x, v = rows[i], values[i]
            gap = sides[i] * (weights[x] @ v + bias) - 1
            dual = min(max(duals[i] - gap / (v @ v + 1), 0.0), cost)
            if step := dual - duals[i]:
                weights[x] += step * sides[i] * v
                bias += step * sides[i]
                duals[i], largest = dual, max(largest, abs(step))
        if largest < 1e-3:
            break
    return Model((weights * scale).astype(np.float32), scale.astype(np.float32), float(bias))


def score(model: Model, text: bytes | None) -> float:
    """0 to 1, at least 0.5 where the model takes the text for a good one."""
    x = features(text)
    margin = model.weights[x].sum(dtype=float) / max(np.linalg.norm(model.scale[x]), 1e-9) + model.bias
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE,
          most_features: int = SAMPLE_FEATURES) -> Model:
    """Fit the model to labelled documents.

    ``labels`` has ``doc_id`` and a label, 1 for good texts.  At most ``sample`` labels are used,
    chosen by a hash of their ids, as long as their texts have ``most_features`` features together;
    null labels and labels without a document don't count.
    """
    chosen = labels.select("doc_id", F.col(label).alias("good")).where("good is not null and doc_id is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)

    @F.arrow_udf("binary")
    def bins(texts: pa.Array) -> pa.Array:
        return pa.array([features(t).tobytes() for t in texts.to_pylist()], pa.binary())

    # The sample bounds the broadcast side and the rows that come back.
    rows = saved(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
                 .select("doc_id", (F.col("good") == 1).alias("good"), bins("text").alias("bins")), "labelled-features")
    so_far = F.sum(F.octet_length("bins") / 4).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "good"))
    rows = rows.withColumn("so_far", so_far).where(F.col("so_far") <= most_features).toArrow().sort_by("doc_id")
    return fit([np.frombuffer(b, np.int32) for b in rows["bins"].to_pylist()], np.array(rows["good"].to_pylist(), bool))


def with_score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 for good texts), replacing columns of these names.

    Null texts count as empty and are scored too.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(model, t) for t in texts.to_pylist()], pa.float64())

    scored = docs.drop("score", "predicted").withColumn("score", scores(F.col(text).cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from the labels of those not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = with_score(docs.select("doc_id", "text"), train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
