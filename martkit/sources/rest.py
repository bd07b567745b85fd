"""REST sources: fetching pages on executors and turning fetched pages into tables.

A fetched page is a row ``(endpoint, page, fetched_at, http_status, body)``.  Fetching runs
inside ``mapInPandas`` over a table of requests, so requests spread over the cluster; the HTTP
transport is a function passed in, which keeps the job testable without a network.
"""

from __future__ import annotations

import datetime as _dt
import json as json_text
import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import json
from martkit.session import workspace

PAGE_SCHEMA = "endpoint string, page int, fetched_at timestamp_ntz, http_status int, body string"

# transport(endpoint, page, timeout_seconds) -> (http_status, body)
Transport = Callable[[str, int, float], tuple[int, str | None]]


def fetch_pages(requests: DataFrame, transport: Transport, timeout: float = 30.0) -> DataFrame:
    """Fetch every ``(endpoint, page)`` request; a transport error becomes status 0."""

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            rows = []
            for endpoint, page in zip(batch["endpoint"], batch["page"]):
                try:
                    status, body = transport(endpoint, int(page), timeout)
                except Exception as exc:  # a failed request is recorded, not raised
                    status, body = 0, repr(exc)
                fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                rows.append((endpoint, int(page), fetched_at, int(status), body))
            yield pd.DataFrame(rows, columns=["endpoint", "page", "fetched_at", "http_status", "body"])

    return requests.select("endpoint", "page").mapInPandas(run, PAGE_SCHEMA)


def successful(pages: DataFrame, body_type: str) -> DataFrame:
    """Status-200 fetches whose body parses to ``body_type`` ('ARRAY' or 'OBJECT')."""
    v = json.parse("body")
    return (pages.where(F.col("http_status") == 200)
            .withColumn("doc", v)
            .where(F.coalesce(json.json_type(F.col("doc")).startswith(body_type), F.lit(False))))


def failed_fetches(pages: DataFrame, body_type: str) -> DataFrame:
    """Fetches that yield nothing: non-200 status or a body of the wrong shape."""
    ok = successful(pages, body_type).select("endpoint", "page", "fetched_at")
    return pages.join(ok, ["endpoint", "page", "fetched_at"], "left_anti")


def digits_or_integer(v: Column, path: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as bigint; anything else null."""
    t = json.json_type(v, path)
    s = F.try_variant_get(v, path, "string")
    return (F.when(json.is_integer_type(t), F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")))


def integral(v: Column, path: str) -> Column:
    """A JSON number with no fractional part as bigint, else null."""
    t = json.json_type(v, path)
    d = F.try_variant_get(v, path, "decimal(38,9)")
    return F.when(json.is_number_type(t) & (d == F.floor(d)), d.try_cast("bigint"))


def posts_from_pages(pages: DataFrame) -> DataFrame:
    """Board posts from successful array pages: one row per element of every such fetch."""
    ok = successful(pages, "ARRAY")
    items = ok.select("endpoint", "page",
                      F.explode(F.try_variant_get("doc", "$", "array<variant>")).alias("p"))
    p = F.col("p")
    return items.select("endpoint", "page",
                        digits_or_integer(p, "$.id").alias("post_id"),
                        digits_or_integer(p, "$.userId").alias("user_id"),
                        F.try_variant_get(p, "$.title", "string").alias("title"))


def orders_from_pages(pages: DataFrame) -> DataFrame:
    """Orders of a paginated endpoint: pages 1, 2, ... up to the first missing, failed or empty
    page; later pages are ignored.  Of several good fetches of a page the latest counts."""
    ok = successful(pages, "OBJECT")
    orders = F.try_variant_get("doc", "$.orders", "array<variant>")
    has_orders = F.coalesce(F.size(orders), F.lit(0)) > 0
    latest = (ok.where(F.col("page") >= 1).groupBy("endpoint", "page")
              .agg(F.max_by(has_orders, "fetched_at").alias("_full"), F.max("fetched_at").alias("fetched_at")))
    good = latest.where("_full")
    # Pages are taken while they form the unbroken run 1, 2, ..., n.
    run = Window.partitionBy("endpoint").orderBy("page")
    taken = good.withColumn("_k", F.row_number().over(run)).where(F.col("page") == F.col("_k"))
    # Only page numbers go through the window; the bodies are joined afterwards.
    taken = (ok.join(taken.select("endpoint", "page", "fetched_at"), ["endpoint", "page", "fetched_at"])
             .groupBy("endpoint", "page").agg(F.any_value("doc").alias("doc")))
    items = taken.select("endpoint", "page", F.explode(orders).alias("o"))
    o = F.col("o")
    return items.select("endpoint", "page",
                        integral(o, "$.order_id").alias("order_id"),
                        integral(o, "$.user_id").alias("user_id"),
                        F.try_variant_get(o, "$.status", "string").alias("status"),
                        integral(o, "$.amount").alias("amount"))


SPACE = re.compile(r"[ \t\n\r]*")


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


DECODER = json_text.JSONDecoder(parse_constant=_no_number)


def _members(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """Key (null in an array), start and end of each value in the JSON array or object at ``at``."""
    close = {"[": "]", "{": "}"}[text[at]]
    at = SPACE.match(text, at + 1).end()
    while text[at] != close:
        key = None
        if close == "}":
            key, at = DECODER.raw_decode(text, at)
            at = SPACE.match(text, SPACE.match(text, at).end() + 1).end()  # past the colon
        end = DECODER.raw_decode(text, at)[1]
        yield key, at, end
        at = SPACE.match(text, end).end()
        if text[at] == ",":
            at = SPACE.match(text, at + 1).end()


def element_texts(body: str | None, key: str = "orders") -> list[str] | None:
    """The elements of a JSON array, or of the array under ``key`` of an object, as they are written.

    Null for a body that is not one valid JSON value, or has no such array.  Of a repeated key
    the last value counts.
    """
    try:
        whole = DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return None
    at = SPACE.match(body).end()
    if isinstance(whole, dict) and isinstance(whole.get(key), list):
        at = [start for name, start, _ in _members(body, at) if name == key][-1]
    elif not isinstance(whole, list):
        return None
    return [body[start:end] for _, start, end in _members(body, at)]


def page_elements(pages: DataFrame) -> DataFrame:
    """Fetched pages with ``elements``: raw texts of a successful fetch, null for any other.

    A plain function takes few rows at a time, so that memory does not depend on the number of pages.
    """

    @F.udf("array<string>")
    def split(body):
        return element_texts(body)

    good = F.when(F.col("http_status") == 200, F.col("body"))
    return pages.select("endpoint", "page", "fetched_at", "http_status", split(good).alias("elements"))


def element_rows(read: DataFrame) -> DataFrame:
    """One row per array element of pages read by :func:`page_elements`, numbered from 1."""
    # The outer form keeps Spark from splitting each body a second time to find the empty arrays.
    rows = read.select("endpoint", "page", "fetched_at", F.posexplode_outer("elements").alias("at", "element_json"))
    return rows.where("at IS NOT NULL").select("endpoint", "page", "fetched_at", (F.col("at") + 1).alias("element_no"), "element_json")


def scan_pages(endpoints: DataFrame, transport: Transport, first_pages: int = 8, timeout: float = 30.0) -> DataFrame:
    """Fetch pages 1, 2, ... of each endpoint until the first one without elements.

    The number of pages need not be known: pages are fetched in waves, spread over the
    cluster, each twice as wide as the one before, and only endpoints whose pages were all
    filled go on to the next wave.  A failed fetch ends its endpoint like an empty page.
    Returns the pages before the end, with ``PAGE_SCHEMA``; a repeated endpoint is scanned once.
    """
    spark, folder = endpoints.sparkSession, workspace(endpoints.sparkSession, "page_scan")
    left, first, count, waves = endpoints.select("endpoint").where("endpoint IS NOT NULL").distinct(), 1, first_pages, []
    while not left.isEmpty():
        numbers = F.explode(F.sequence(F.lit(first), F.lit(first + count - 1)))
        requests = left.select("endpoint", numbers.alias("page")).repartition("endpoint", "page")
        waves.append(f"{folder}/{len(waves)}")
        fetch_pages(requests, transport, timeout).write.parquet(waves[-1])
        wave = page_elements(spark.read.parquet(waves[-1]))
        left = wave.groupBy("endpoint").agg(F.bool_and(F.coalesce(F.size("elements") > 0, F.lit(False))).alias("filled")).where("filled")
        first, count = first + count, 2 * count
    if not waves:
        return spark.createDataFrame([], PAGE_SCHEMA)
    pages = spark.read.parquet(*waves)
    empty = page_elements(pages).where("elements IS NULL OR size(elements) = 0")
    return (pages.join(empty.groupBy("endpoint").agg(F.min("page").alias("end")), "endpoint")
            .where("page < end").drop("end"))
