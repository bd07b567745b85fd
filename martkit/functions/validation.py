"""Validation rules as column expressions.

Two rule sets exist for landed user rows.  The strict set never yields null and never raises:
an unconvertible value is simply invalid.  The shape set is looser and, like SQL pattern
matching, yields null for null input.  Expressions end in ``\\z`` because Java's ``$`` also
matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Address pattern: local part of letters, digits and . _ % + -, a domain of letters, digits,
# dots and dashes, and a top-level domain of at least two letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Canonical UUID text: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Looser rules: digits only; date shape yyyy-mm-dd.
DIGITS_ONLY = r"^[0-9]+\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_ascii_digits(col: str | Column) -> Column:
    """One or more ASCII digits and nothing else; never null."""
    return F.coalesce(_c(col).rlike(DIGITS_ONLY), F.lit(False))


def is_int_in_range(col: str | Column, low: int, high: int) -> Column:
    """ASCII digits whose value lies in ``[low, high]``; never null, never raises."""
    number = F.regexp_extract(_c(col), DIGITS_ONLY, 0).try_cast("decimal(38,0)")
    return F.coalesce(number.between(low, high), F.lit(False))


def is_basic_email(col: str | Column) -> Column:
    """Something stands before the first '@'; never null."""
    return F.coalesce(_c(col).rlike("^[^@]+@"), F.lit(False))


def is_calendar_date(col: str | Column) -> Column:
    """``yyyy-mm-dd`` in ASCII digits that names a day of year 1 or later; never null."""
    day = F.try_to_date(F.regexp_extract(_c(col), DATE_SHAPE, 0), "yyyy-MM-dd")
    return F.coalesce(day >= F.lit("0001-01-01").cast("date"), F.lit(False))


def matches(col: str | Column, pattern: str) -> Column:
    """Whole-text regular-expression match; null for null input."""
    return _c(col).rlike(pattern)


def is_email_address(col: str | Column) -> Column:
    return matches(col, EMAIL_PATTERN)


def is_uuid(col: str | Column) -> Column:
    return matches(col, UUID_PATTERN)


def strict_user_flags() -> dict[str, Column]:
    """The four strict flags of a landed user row."""
    return {
        "valid_user": is_ascii_digits("user_id"),
        "valid_age": is_int_in_range("age", 0, 120),
        "valid_email": is_basic_email("email"),
        "valid_date": is_calendar_date("registration_date"),
    }


def pattern_user_flags() -> dict[str, Column]:
    """The looser pattern flags of a landed user row."""
    return {
        "valid_user": matches("user_id", DIGITS_ONLY),
        "valid_age": matches("age", DIGITS_ONLY),
        "valid_email": F.col("email").isNotNull(),
        "valid_date": matches("registration_date", DATE_SHAPE),
    }
