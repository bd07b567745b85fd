"""Date and time expressions: calendar boundaries, week starts, safe parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def months_between_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``: 31 Jan -> 1 Feb is 1."""
    s, e = _c(start), _c(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def week_start_sunday(day: str | Column) -> Column:
    """The Sunday on or before ``day`` (``dayofweek`` is 1 for Sunday)."""
    d = _c(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def start_of(unit: str, ts: str | Column) -> Column:
    """Start of day, month or year of a date or timestamp; week starts on Sunday."""
    t = _c(ts)
    if unit == "week":
        return week_start_sunday(F.to_date(t))
    if unit == "day":
        return F.date_trunc("day", t)
    return F.trunc(F.to_date(t), unit)




def parse_mixed_date(col: str | Column) -> Column:
    """Read a date written in one of several layouts; null when none fits or it is not real.

    The first layout whose pattern matches the trimmed text decides; a date must exist and
    be in year 0001 or later.
    """
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    ymd = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)
    parts_ymd = (F.element_at(ymd, 1), F.element_at(ymd, 2), F.element_at(ymd, 3))
    parts_dmy = (F.element_at(ymd, 3), F.element_at(ymd, 2), F.element_at(ymd, 1))
    compact = (F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))

    def build(y: Column, m: Column, d: Column) -> Column:
        yi, mi, di = (x.try_cast("int") for x in (y, m, d))
        text = F.format_string("%04d-%02d-%02d", yi, mi, di)
        return F.when((yi >= 1) & (yi <= 9999), F.try_to_date(text, "yyyy-MM-dd"))

    return (F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), build(*parts_ymd))
            .when(t.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), build(*parts_dmy))
            .when(t.rlike(r"^\d{8}$"), build(*compact))
            .when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?$"), build(*parts_ymd))
            .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), build(*parts_dmy)))


def parse_mixed_timestamp(col: str | Column) -> Column:
    """A time written in one of several layouts, as a timestamp in UTC without zone.

    ``2024-03-05 14:07:09`` with a space or ``T``, fractions, and ``Z`` or an offset such as
    ``+03:00``; ``05.03.2024 14:07``, with or without seconds; whole seconds since 1970.  Text
    without an offset is UTC.  Null when no layout fits or the time is not real.
    """
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    iso = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:Z|([+-])(\d{2}):?(\d{2}))?$"
    dotted = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}(?::\d{2})?)$"

    def part(layout: str, n: int) -> Column:
        return F.regexp_extract(t, layout, n)

    def number(n: int) -> Column:
        return F.coalesce(part(iso, n).try_cast("int"), F.lit(0))

    local = F.concat_ws(" ", part(iso, 1), part(iso, 2)).try_cast("timestamp_ntz")
    ahead = F.make_dt_interval(F.lit(0), number(4), number(5))
    day = F.concat_ws("-", part(dotted, 3), part(dotted, 2), part(dotted, 1))
    epoch = F.expr("timestamp_ntz'1970-01-01'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), t.try_cast("decimal(18,6)"))
    return (F.when(t.rlike(iso), F.when(part(iso, 3) == "-", local + ahead).otherwise(local - ahead))
            .when(t.rlike(dotted), F.concat_ws(" ", day, part(dotted, 4)).try_cast("timestamp_ntz"))
            .when(t.rlike(r"^\d{1,11}$"), epoch))
