"""Digests and 64-bit row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_text(col: str | Column) -> Column:
    """Text trimmed of surrounding white space and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def sha256_hex(col: str | Column) -> Column:
    return F.sha2(F.encode(col, "UTF-8"), 256)


def md5_hex(col: str | Column) -> Column:
    return F.md5(F.encode(col, "UTF-8"))


def fingerprint(*cols: str) -> Column:
    """64-bit fingerprint of a tuple of columns.

    The tuple is first encoded as JSON with nulls kept, so null differs from '' and a value
    moved to another column changes the text; xxhash64 of that text is stable across runs
    and clusters (fixed seed).
    """
    encoded = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.xxhash64(encoded)
