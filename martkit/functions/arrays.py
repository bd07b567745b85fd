"""Array helpers built from Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_desc(a: Column) -> Column:
    return F.sort_array(a, asc=False)


def sorted_distinct(a: Column) -> Column:
    return F.array_sort(F.array_distinct(a))


def has(a: Column, value) -> Column:
    """Element test that is false, not null, for an array without the value."""
    return F.coalesce(F.array_contains(a, value), F.lit(False))


def first_match(a: Column, predicate) -> Column:
    """First element (in array order) satisfying ``predicate``, null if none."""
    return F.get(F.filter(a, predicate), 0)


def word_count(text: str | Column, sep: str = " ") -> Column:
    """Number of non-empty pieces of ``text`` split on ``sep``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.size(F.filter(F.split(t, sep), lambda x: x != ""))
