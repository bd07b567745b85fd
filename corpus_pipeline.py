"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order.  Each stage takes the documents that the
one before it kept, written as Parquet and read back, so that it never starts from the documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import classifier, mixing, packing, quality_rules, simhash
from martkit.llm.staging import saved, send_few_rows
from martkit.llm.text import word_count
from martkit.session import table


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones takes for good."""
    send_few_rows(spark)
    labels = table(spark, tables_dir, "labels").where(~classifier.held_out())
    model = classifier.train(table(spark, tables_dir, "documents"), labels)
    return classifier.with_score(docs, model).where("predicted = 1").select(docs.columns)


def well_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    send_few_rows(spark)
    return quality_rules.judge(quality_rules.with_counts(docs)).where("kept").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    send_few_rows(spark)
    return simhash.drop_near_duplicates(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, always whole, in the order of the mix."""
    sized = docs.withColumn("size", word_count("text"))
    mixed = mixing.whole_documents(mixing.mix(sized, mixing.cyclic_weights(docs), key=("doc_id", "text")))
    rows = mixing.mixed_documents(mixed).withColumn("n_chars", F.length("text").cast("long"))
    return rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of all documents with their places in sequences of 4,096."""
    send_few_rows(spark)
    return packing.pack(packing.tokenize(docs.select("doc_id", "text"), packing.word_tokenizer()))


STAGES = [
    ("quality classifier", good_texts),
    ("quality rules", well_formed),
    ("near duplicates", distinct_texts),
    ("source mix", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to packed pieces of tokens."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
