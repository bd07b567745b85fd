"""CSV files whose quoted texts contain line breaks, read in as many splits as their size asks for.

Whether a line begins a record depends on all quotes before it in its file: an even number
means that no quoted text is open.  The count is carried along the numbered lines in
stretches, so that no task has to read a file from its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martkit.operators import sequence as seq
from martkit.sources.files import read_lines

#: Stands before a letter: ``n`` for a missing value, ``a`` for the character itself.
MARK = "\x01"


def read_csv_records(spark: SparkSession, paths: str | Sequence[str], schema: StructType, header: bool = True,
                     stretch: int = 100_000) -> DataFrame:
    """``(file_name, line_no, <fields>)``: whole records with the line on which each starts.

    Fields come in the order of ``schema`` and must not be called like the first two columns.  An
    empty field is null, a quoted empty one is an empty text, and a quote inside a quoted
    text is doubled.  Only line feeds end a line.  With ``header`` the first record of each file is left out.
    A field that does not fit its type is null.  A quote that is never closed makes the rest of its file one
    record.  ``stretch`` is the number of lines counted together and does not change the result.
    """
    lines = read_lines(spark, paths, line_end="\n")
    quotes = F.length("content") - F.length(F.replace("content", F.lit('"'), F.lit("")))
    counts = lines.select("file_name", "line_no", quotes.cast("bigint").alias("quotes"),
                          F.floor(F.col("line_no") / stretch).cast("bigint").alias(seq.BUCKET))
    counts = seq.running(counts, "file_name", ["line_no"], F.col("quotes"), "before", "sum", inclusive=False)
    begins = F.when(F.coalesce("before", F.lit(0)) % 2 == 0, F.col("line_no"))
    starts = seq.running(counts, "file_name", ["line_no"], begins, "start", "max").select("file_name", "line_no", "start")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "content")))
    records = (lines.join(starts, ["file_name", "line_no"]).groupBy("file_name", "start")
               .agg(F.array_join(F.transform(parts, lambda part: part["content"]), "\n").alias("record")))
    if header:
        records = records.where("start > 1")
    marked = F.replace("record", F.lit(MARK), F.lit(f"{MARK}a"))
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": f"{MARK}n"}
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = records.select("file_name", F.col("start").alias("line_no"), F.from_csv(marked, types, options).alias("r"))
    fields = []
    for f in schema:
        value = F.col("r")[f.name]
        fields.append((F.replace(value, F.lit(f"{MARK}a"), F.lit(MARK)) if f.dataType == StringType() else value).alias(f.name))
    return parsed.select("file_name", "line_no", *fields)
