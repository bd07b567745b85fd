"""CSV records with line breaks in quotes, and pages fetched up to the first empty one."""

from __future__ import annotations

import json

from pyspark.sql.types import LongType, StringType, StructType

from martkit.sources.records import read_csv_records
from martkit.sources.rest import scan_pages

# Made-up texts with everything that CSV has to protect.
TEXTS = ["plain", "two\nlines", 'a "quoted"\n\nword, and more', "", None, "\r\n", '"', "\n", "\x01a \x01n", " padded ", "a\rb", "é,ж\n" * 40]


def test_records_do_not_depend_on_splits(spark, tmp_path):
    schema = StructType().add("id", LongType()).add("text", StringType()).add("note", StringType())
    wanted, folder = [], tmp_path / "csv"
    folder.mkdir()
    for name in ("a", "b"):
        out, line = "id,text,note\n", 2
        for i, text in enumerate(TEXTS * 3):
            record = f"{i}," + ("" if text is None else '"' + text.replace('"', '""') + '"') + ",x\n"
            wanted.append((name, line, i, text, "x"))
            out, line = out + record, line + record.count("\n")
        (folder / name).write_bytes(out.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("97b", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            records = read_csv_records(spark, str(folder), schema, stretch=7)
            assert records.columns == ["file_name", "line_no", "id", "text", "note"]
            rows = records.collect()
            assert sorted((r.file_name[-1], *r[1:]) for r in rows) == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pages_are_fetched_up_to_the_first_empty_one(spark):
    lengths = {"long": 11, "short": 1, "none": 0, "broken": 2}

    def transport(endpoint, page, timeout):
        if endpoint == "broken" and page == 3:
            raise OSError("made-up failure")
        # The page after the first empty one is a stale one that must not come back.
        filled = page <= lengths[endpoint] or page == lengths[endpoint] + 2
        return 200, json.dumps([{"id": page}] if filled else [])

    endpoints = spark.createDataFrame([(e,) for e in [*lengths, "long", None]], "endpoint string")
    got = sorted((r.endpoint, r.page) for r in scan_pages(endpoints, transport, first_pages=2).collect())
    assert got == sorted((e, p) for e, n in lengths.items() for p in range(1, n + 1))
    assert scan_pages(endpoints.limit(0), transport).collect() == []
