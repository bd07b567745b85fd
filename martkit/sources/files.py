"""File sources and sinks: landed text files as numbered lines, CSV/JSON/JSONL/Avro writers,
Parquet reads with pushdown and Parquet footer metadata.

Landed files are handled as a *lines table* ``(file_name, line_no, content)``: one row per
physical line, 1-based, blank lines counted.  :func:`read_lines` builds it from real files;
a landing zone that already stores lines as a table can be used directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The Avro data source, addressed by class name (bundled with Spark, no extra jar).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_lines(spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """Read text files as ``(file_name, line_no, content)`` with per-file 1-based numbers.

    Lines are numbered without a global sort: each split of a file is identified by its start
    offset, rows within a split keep their scan order (``monotonically_increasing_id``), and
    the line number is the count of lines in earlier splits of the same file plus the
    position within the split.  Only one small row per split reaches the window.  Lines end
    with ``line_end``, by default with a line feed, a carriage return or both.
    """
    raw = (spark.read.text(paths, lineSep=line_end)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("content")))
    per_split = (raw.groupBy("file_name", "split_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")))
    w = Window.partitionBy("file_name").orderBy("split_start")
    offsets = per_split.select(
        "file_name", "split_start", "first_row",
        (F.sum("n").over(w) - F.col("n")).alias("offset"))
    return (raw.join(offsets, ["file_name", "split_start"])
            .select("file_name",
                    (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
                    "content"))


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read whole files as ``(file_name, content)``, one row per file (one task per file)."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")))


def write_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """CSV with a header and a fixed column order, replacing the target."""
    (df.select(*columns).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("emptyValue", "").csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are written as null rather than dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_json_arrays(df: DataFrame, path: str, group: str, order: str) -> None:
    """One JSON array document per value of ``group`` (rows in ``order``), non-ASCII kept.

    ``group`` is the landed file a row came from, so each output document is bounded by the
    size of its input file.
    """
    cols = [c for c in df.columns if c != group]
    docs = (df.groupBy(group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"),
                                                      F.struct(*cols).alias("r")))).alias("rows"))
            .select(F.to_json(F.transform("rows", lambda x: x["r"]),
                              {"ignoreNullFields": "false"}).alias("value")))
    docs.write.mode("overwrite").text(path)


def write_avro(df: DataFrame, path: str, avro_schema: str) -> None:
    """Avro files written with an explicit named-record schema."""
    df.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", avro_schema).save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def read_parquet_where(spark: SparkSession, path: str, columns: Sequence[str], condition) -> DataFrame:
    """Parquet scan with the filter and the column choice pushed into the scan."""
    return spark.read.parquet(path).where(condition).select(*columns)


PARQUET_FOOTER_SCHEMA = ("file_path string, num_rows bigint, num_columns int, "
                         "num_row_groups int, schema string")


def parquet_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file under ``path`` with footer counts and schema text.

    Files are listed by the binary-file source with only the ``path`` column selected, so no
    content is read; each executor then opens the footers of its own share of files.
    """
    def read_footers(batches: Iterator) -> Iterator:
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for file_path in batch["path"]:
                fs, inner = pafs.FileSystem.from_uri(file_path)
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                    arrow_schema = meta.schema.to_arrow_schema()
                    out.append((file_path, meta.num_rows, len(arrow_schema), meta.num_row_groups,
                                str(arrow_schema)))
            yield pd.DataFrame(out, columns=["file_path", "num_rows", "num_columns",
                                             "num_row_groups", "schema"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True).load(path).select("path"))
    return files.mapInPandas(read_footers, PARQUET_FOOTER_SCHEMA)
