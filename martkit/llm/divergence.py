"""How the word use of each source differs from its language and from the other sources.

Terms are counted column by column inside the tasks: a slice of texts is put in lower case, split
into terms, dictionary-encoded and grouped with Arrow's own functions, and only counts leave the
task.  Spark merges these partial counts.  For the differences between sources, the merged counts
are cut into shards of terms; each shard holds one column of counts for each source, and adds up
the differences of all its columns at once.

The driver handles one row per language and source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.session import table

#: What stands between terms: ASCII characters other than letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
SLICE_BYTES = 4 << 20
HELD_ROWS = 250_000
GROUP = ["lang", "source"]
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0))
    edges = np.unique([0, *cuts, len(ends)])
    for a, b in zip(edges, edges[1:], strict=False):
        yield batch.slice(a, b - a)


def _count_terms(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term, by language and source; a null term lists the group."""
    lists = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), BETWEEN)
    found = pa.table({"doc": pc.list_parent_indices(lists), "term": pc.list_flatten(lists).dictionary_encode()})
    found = found.filter(pc.greater(pc.binary_length(found["term"].cast(pa.string())), 0))
    each = found.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    terms = pa.table({c: rows[c].take(each["doc"].combine_chunks()) for c in GROUP}
                     | {"term": each["term"].cast(pa.string()), "n": each["count_all"]})
    counted = terms.group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    counted = counted.rename_columns(["lang", "source", "term", "n", "docs"])
    groups = pa.table({c: rows[c] for c in GROUP}).group_by(GROUP, use_threads=False).aggregate([])
    none = pa.array(np.zeros(len(groups), np.int64))
    return pa.concat_tables([counted, groups.append_column("term", pa.nulls(len(groups), pa.string()))
                             .append_column("n", none).append_column("docs", none)])


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term, and documents that have it.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case.  Null texts, languages
    and sources count as empty.  Each language and source also has a row with a null term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in (s for b in batches for s in _slices(b)):
            held.append(_count_terms(part))
            if sum(map(len, held)) > HELD_ROWS:
                held = [_merged(held)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in [*GROUP, "text"]])
    partial = texts.mapInArrow(count, COUNTS)
    return partial.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _merged(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns(["lang", "source", "term", "n", "docs"])


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * n / total) in whole numbers, three digits at a time so that nothing overflows."""
    share, rest = n // total, n % total
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


def _share_column(n: Column, total: Column) -> Column:
    """The same as :func:`_share`, for columns."""
    wide = (n.cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.lit(1) + F.call_function("div", wide, total.cast("decimal(20,0)")).cast("long")


def divergences(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source of ``docs``.

    A language keeps the terms that stand in at least ``least_docs`` of its documents.  The share
    of a kept term is taken in billionths, rounded down, plus one, with ``smoothing`` added to
    every count.  Part ``pair`` has the summed differences of all shares from each other source of
    the language, 0 if it keeps no term; part ``term`` the ``top`` terms that the source uses more
    than its language.  Ranks run from 1 by falling value, then item.  Repeated rows count each
    time; an empty table gives an empty result.
    """
    counts = saved(term_counts(docs), "term-counts")
    kept = saved(counts.where("term is not null").groupBy("lang", "term")
                 .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    used = saved(counts.join(kept, ["lang", "term"]).select("lang", "term", "source", "n", "lang_n"), "used-terms")

    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (counts.where("term is null").select(*GROUP).join(totals, GROUP, "left").join(whole, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]).orderBy(*GROUP).collect())
    if not groups:
        return docs.sparkSession.createDataFrame([], "lang string, source string, part string, item string, value bigint, rank int")
    numbered = docs.sparkSession.createDataFrame(groups).withColumn("smoothed", F.col("total") + smoothing * F.col("terms")).withColumn(
        "lang_smoothed", F.col("lang_total") + smoothing * F.col("terms"))

    # One row for each language and source.
    shares = used.join(F.broadcast(numbered), GROUP).withColumn("value", _share_column(F.col("n") + smoothing, F.col("smoothed"))
                                                               - _share_column(F.col("lang_n") + smoothing, F.col("lang_smoothed")))
    terms = shares.where("value > 0").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pairs(used, groups, smoothing).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(ranked)


def _pairs(used: DataFrame, groups: list, smoothing: int) -> DataFrame:
    """``(lang, source, part, item, value)``: summed differences of each two sources of a language."""
    spark = used.sparkSession
    sources: dict[str, list[str]] = {}
    totals: dict[str, list[int]] = {}
    for g in groups:
        sources.setdefault(g["lang"], []).append(g["source"])
        totals.setdefault(g["lang"], []).append(g["total"] + smoothing * g["terms"])

    def differences(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(s), len(s)), np.int64) for lang, s in sources.items()}
        places = {lang: {s: n for n, s in enumerate(names)} for lang, names in sources.items()}
        for shard in shards:
            langs = shard["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = shard.filter(pc.equal(langs.indices, code))
                of_row = pc.list_parent_indices(rows["uses"]).to_numpy()
                uses = pc.list_flatten(rows["uses"])
                column = np.array([places[lang][s] for s in uses.field("source").to_pylist()], np.int64)
                n = np.zeros((len(sources[lang]), len(rows)), np.int64)
                n[column, of_row] = uses.field("n").to_numpy()
                share = _share(n + smoothing, np.array(totals[lang])[:, None])
                for k, own in enumerate(share):
                    sums[lang][k] += np.abs(share - own).sum(1)
        found = [(lang, a, b, int(sums[lang][i, k])) for lang, names in sources.items()
                 for i, a in enumerate(names) for k, b in enumerate(names) if sums[lang][i, k]]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "item", "value"), f, strict=True)) for f in found],
                                         pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))

    uses = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"))
    partial = uses.mapInArrow(differences, "lang string, source string, item string, value bigint")
    summed = partial.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    # Each source's row lists the others of its language.
    listed = spark.createDataFrame([(lang, s, [o for o in names if o != s]) for lang, names in sources.items() for s in names],
                                   "lang string, source string, others array<string>")
    return (listed.select(*GROUP, F.explode("others").alias("item")).join(summed, [*GROUP, "item"], "left")
            .select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def source_divergences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in word use between the sources of the documents."""
    return divergences(table(spark, tables_dir, "documents").select("text", "lang", "source"))
