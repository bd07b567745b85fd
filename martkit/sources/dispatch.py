"""One entry point for reading a source by kind, each kind mapped to a Spark reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.sources import files

# Reader options per file kind: CSV by header with doubled-quote escapes; JSON arrays span
# lines; everything else uses Spark's defaults.
KINDS = {
    "csv": ("csv", {"header": "true", "escape": '"'}),
    "json": ("json", {"multiLine": "true"}),
    "jsonl": ("json", {}),
    "parquet": ("parquet", {}),
    "avro": (files.AVRO_FORMAT, {}),
    "text": ("text", {}),
}


def read_source(spark: SparkSession, kind: str, path: str | Sequence[str], schema: str | None = None,
                **options: str) -> DataFrame:
    """Read ``path`` as ``kind``; an unknown kind raises ``ValueError`` before any read."""
    if kind not in KINDS:
        raise ValueError(f"unknown source kind: {kind}")
    fmt, defaults = KINDS[kind]
    reader = spark.read.format(fmt).options(**{**defaults, **options})
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def records_to_table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """A typed table from a small list of records (for parameters and fixtures)."""
    return spark.createDataFrame(records, schema)


def read_many(spark: SparkSession, sources: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Read several ``(kind, path)`` sources, keep ``columns`` and combine them by name."""
    unknown = [k for k, _ in sources if k not in KINDS]
    if unknown:
        raise ValueError(f"unknown source kind(s): {', '.join(unknown)}")
    frames = [read_source(spark, k, p).select(*columns) for k, p in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
