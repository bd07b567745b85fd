"""Column expressions on whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: str, n: Column) -> Column:
    """The text up to its ``n``-th word, spaced as it was, without white space before or after."""
    spaced = F.regexp_extract_all(F.col(text), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    return F.rtrim(F.array_join(F.slice(spaced, F.lit(1), n.cast("int")), ""))
