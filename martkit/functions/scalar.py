"""Scalar helpers where the expected meaning differs from Spark's built-in of the same idea.

Most scalar work uses ``pyspark.sql.functions`` directly (``lower``, ``instr``, ``md5``,
``transform``, ...).  The helpers below pin down the cases that need care: unsigned ranges,
literal separators, single replacements, half-even rounding of doubles, null-skipping arg
extremes and unsigned random numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.casts import UINT16_MAX, UINT32_MAX, UINT8_MAX

# Bounds of the unsigned integer types (UInt8, UInt16, UInt32, UInt64).
UNSIGNED_MAX = {8: UINT8_MAX, 16: UINT16_MAX, 32: UINT32_MAX, 64: 18446744073709551615}
# Spark type that holds each unsigned width.
UNSIGNED_TYPE = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_unsigned(col: str | Column, bits: int) -> Column:
    """Number or text -> the next wider signed type, null outside ``[0, 2**bits - 1]``."""
    value = _c(col).try_cast("decimal(38,0)")
    return F.when(value.between(0, UNSIGNED_MAX[bits]), value.cast(UNSIGNED_TYPE[bits]))


def replace_one(col: str | Column, find: str, replacement: str) -> Column:
    """Replace only the first occurrence of the literal ``find``."""
    c = _c(col)
    at = F.instr(c, find)
    return F.when(at > 0, F.overlay(c, F.lit(replacement), at, F.lit(len(find)))).otherwise(c)


def split_literal(col: str | Column, separator: str) -> Column:
    """Split on a literal separator (no regular-expression meaning)."""
    return F.split(_c(col), "\\Q" + separator + "\\E")


def regex_extract_first(col: str | Column, pattern: str) -> Column:
    """First capture group if the pattern has one, else the whole first match."""
    import re

    group = 1 if re.compile(pattern).groups else 0
    return F.regexp_extract(_c(col), pattern, group)


def regex_extract_all(col: str | Column, pattern: str) -> Column:
    import re

    group = 1 if re.compile(pattern).groups else 0
    return F.regexp_extract_all(_c(col), F.lit(pattern), F.lit(group))


def regex_replace_one(col: str | Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (with a literal replacement)."""
    c = _c(col)
    at = F.regexp_instr(c, F.lit(pattern))
    found = F.regexp_substr(c, F.lit(pattern))
    return F.when(at > 0, F.overlay(c, F.lit(replacement), at, F.length(found))).otherwise(c)


def round_half_even(col: str | Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals on the scaled value
    (0.125 -> 0.12, 23/40 -> 0.57)."""
    scale = 10 ** digits
    return F.rint(_c(col) * scale) / scale


def arg_max_skip_null(value: str | Column, by: str | Column) -> Column:
    """``value`` at the greatest ``by`` among rows where ``value`` is not null."""
    v = _c(value)
    return F.max_by(v, F.when(v.isNotNull(), _c(by)))


def arg_min_skip_null(value: str | Column, by: str | Column) -> Column:
    v = _c(value)
    return F.min_by(v, F.when(v.isNotNull(), _c(by)))


def random_uint32(seed: int | None = None) -> Column:
    """Uniform random unsigned 32-bit integer per row."""
    return F.floor(F.rand(seed) * F.lit(4294967296.0)).cast("bigint")
