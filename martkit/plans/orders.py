"""Shop-order jobs: normalisation, derived columns, routing, fixed-size batches, refund
matching and a configurable extract-transform-load run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.casts import parse_amount
from martkit.functions.dates import parse_mixed_timestamp
from martkit.operators.dedup import latest_per_key
from martkit.operators.ordering import global_row_number
from martkit.session import table, workspace
from martkit.sources.parts import merge_into_parts, read_parts, read_rows_of

ORDER_COLUMNS = ["order_id", "user_id", "status", "amount", "created_at", "updated_at"]

NORMALIZE_ORDERS_SQL = r"""
SELECT order_id, amount, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
FROM shop_orders
"""

DERIVE_ORDER_TAX_SQL = r"""
SELECT order_id, amount, amount::DOUBLE * 1.2 AS amount_with_tax, amount * 2 AS amount_doubled
FROM shop_orders
"""

ORDER_ROUTING_SQL = r"""
SELECT *, CASE WHEN amount IS NULL OR amount <= 0 THEN 'error' ELSE 'clean' END AS route
FROM shop_orders
"""

PAID_BIG_ORDERS_BATCHES_SQL = r"""
WITH k AS (SELECT *, row_number() OVER (ORDER BY updated_at, order_id, status,
             amount NULLS FIRST, user_id, created_at) - 1 AS n
           FROM shop_orders WHERE status = 'paid' AND amount >= 150)
SELECT (n // 3)::BIGINT AS batch_id, (n % 3)::INT AS pos, order_id, user_id, amount FROM k
"""

MATCHING_REFUNDS_SQL = r"""
WITH o AS (SELECT order_id, user_id, amount, created_at FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
               status DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST,
               created_at DESC NULLS LAST) = 1),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS p
      FROM o WHERE amount IS NOT NULL),
pairs AS (SELECT j.user_id, j.p AS pj, i.p AS pi, i.order_id AS oi, j.order_id AS oj, i.amount AS ai
          FROM s j JOIN s i ON i.user_id = j.user_id AND i.amount + j.amount = 0 AND i.p < j.p),
first_j AS (SELECT user_id, min(pj) AS pj FROM pairs GROUP BY user_id)
SELECT p.user_id, arg_max(p.oi, p.pi) AS first_order_id, min(p.oj) AS second_order_id,
       arg_max(p.ai, p.pi) AS amount_i
FROM pairs p JOIN first_j f ON f.user_id = p.user_id AND f.pj = p.pj
GROUP BY p.user_id
"""

ORDERS_ETL_RUN_SQL = r"""
WITH t AS (SELECT order_id, user_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
                  amount, created_at, updated_at, amount::DOUBLE * 1.2 AS amount_with_tax
           FROM shop_orders)
SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST) = 1
"""


def normalized_status(col: str = "status"):
    """Status without edge white space (spaces, tabs, newlines), lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def normalize_orders(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("order_id").cast("bigint"), F.col("amount").cast("bigint"),
                         normalized_status().alias("status"))


def normalize_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_orders(table(spark, tables_dir, "shop_orders"))


def with_tax(orders: DataFrame, rate: float = 0.2) -> DataFrame:
    """Add ``amount_with_tax`` = amount * (1 + rate) as a double."""
    return orders.withColumn("amount_with_tax", F.col("amount").cast("double") * (1.0 + rate))


def derive_order_tax(orders: DataFrame) -> DataFrame:
    return (with_tax(orders).withColumn("amount_doubled", F.col("amount") * 2)
            .select("order_id", "amount", "amount_with_tax", "amount_doubled"))


def derive_order_tax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_order_tax(table(spark, tables_dir, "shop_orders"))


def route_orders(orders: DataFrame) -> DataFrame:
    """``route`` = 'error' for a null or non-positive amount, else 'clean'."""
    bad = F.col("amount").isNull() | (F.col("amount") <= 0)
    return orders.withColumn("route", F.when(bad, "error").otherwise("clean"))


def write_routes(routed: DataFrame, path: str) -> None:
    """Both routes in one pass: one write partitioned by ``route``."""
    routed.write.mode("overwrite").partitionBy("route").parquet(path)


def order_routing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = workspace(spark, "order_routes")
    write_routes(route_orders(table(spark, tables_dir, "shop_orders")), path)
    return spark.read.parquet(path).select(*ORDER_COLUMNS, "route")


# Order of the order feed for batching: time, id, then the remaining columns (nulls first).
FEED_ORDER = ["updated_at", "order_id", "status", "amount", "user_id", "created_at"]


def fixed_batches(df: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Consecutive batches of ``size`` rows in ``order``: ``batch_id`` and ``pos`` from 0.

    The last batch may be short.  A size of 0 or less is an error.
    """
    if size <= 0:
        raise ValueError("batch size must be positive")
    numbered = global_row_number(df, [F.col(c).asc_nulls_first() for c in order], "_n")
    return (numbered.withColumn("batch_id", F.floor(F.col("_n") / size).cast("bigint"))
            .withColumn("pos", (F.col("_n") % size).cast("int")).drop("_n"))


def paid_big_orders(orders: DataFrame, threshold: int = 150) -> DataFrame:
    """Rows with status exactly 'paid' (no trimming, case-sensitive) and amount >= threshold."""
    return orders.where((F.col("status") == "paid") & (F.col("amount") >= threshold))


def paid_big_orders_batches(orders: DataFrame, size: int = 3) -> DataFrame:
    return (fixed_batches(paid_big_orders(orders), FEED_ORDER, size)
            .select("batch_id", "pos", "order_id", "user_id", "amount"))


def paid_big_orders_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_big_orders_batches(table(spark, tables_dir, "shop_orders"))


def as_batch_arrays(batches: DataFrame) -> DataFrame:
    """Rows of (batch_id, pos, ...) as one row per batch holding its items in pos order."""
    items = [c for c in batches.columns if c not in ("batch_id", "pos")]
    return (batches.groupBy("batch_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", *items))).alias("items"))
            .select("batch_id", F.transform("items", lambda x: x.dropFields("pos")).alias("items")))


def flatten_batches(batches: DataFrame, batch_col: str = "batch_id", items: str = "items") -> DataFrame:
    """One row per array element, ``seq`` = overall position from 0 (batch, then element).

    Empty batches give nothing.  Each batch array is exploded where it lies; only the
    numbering needs the global order.
    """
    exploded = batches.select(batch_col, F.posexplode(items).alias("_pos", "_item"))
    numbered = global_row_number(exploded, [batch_col, "_pos"], "seq")
    return numbered.select("seq", "_item.*")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Latest row per order id: greatest updated_at, then status, then amount (nulls lowest)."""
    return latest_per_key(orders, "order_id", ["updated_at", "status", "amount"])


def matching_refunds(orders: DataFrame) -> DataFrame:
    """Per user, the first order j cancelling an earlier order i (amount_i + amount_j = 0), and
    the latest such i.

    Orders are compared by (created_at, order_id).  Only equi-joins against aggregates are
    used: the earliest position of each (user, amount) finds the candidate j's, the earliest
    j per user is kept, and the latest earlier order with the opposite amount is its i.  No
    pairs within a user are ever formed.
    """
    o = (latest_orders(orders).where(F.col("amount").isNotNull())
         .select("user_id", "order_id", "amount", F.struct("created_at", "order_id").alias("at")))
    first_at = (o.groupBy("user_id", "amount").agg(F.min("at").alias("first_at"))
                .select("user_id", (-F.col("amount")).alias("amount"), "first_at"))
    candidates = o.join(first_at, ["user_id", "amount"]).where(F.col("first_at") < F.col("at"))
    j = (candidates.groupBy("user_id").agg(F.min(F.struct("at", "amount")).alias("j"))
         .select("user_id", F.col("j.at").alias("j_at"), (-F.col("j.amount")).alias("amount")))
    i = (o.join(j, ["user_id", "amount"]).where(F.col("at") < F.col("j_at"))
         .groupBy("user_id").agg(F.max(F.struct("at", "amount")).alias("i"), F.first("j_at").alias("j_at")))
    return i.select("user_id", F.col("i.at.order_id").alias("first_order_id"),
                    F.col("j_at.order_id").alias("second_order_id"),
                    F.col("i.amount").alias("amount_i"))


def matching_refunds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching_refunds(table(spark, tables_dir, "shop_orders"))


# ---------------------------------------------------------------------------------------------
# A configured extract-transform-load run.

Step = Callable[[DataFrame], DataFrame]


def normalize_status_step(df: DataFrame) -> DataFrame:
    return df.withColumn("status", normalized_status())


def tax_step(df: DataFrame) -> DataFrame:
    return with_tax(df)


@dataclass
class EtlJob:
    """Source, ordered steps and load mode as configuration of one Spark job.

    ``mode`` is 'full' (the target becomes the transformed rows) or 'upsert' (the latest row
    per ``key`` by ``order`` replaces the target's row).
    """

    source: Callable[[SparkSession], DataFrame]
    steps: Sequence[Step] = field(default_factory=list)
    mode: str = "full"
    key: str = "order_id"
    order: Sequence[str] = ("updated_at", "status", "amount")

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = df.transform(step)
        return df

    def run(self, spark: SparkSession, target: str) -> DataFrame:
        from martkit.sources import tables
        from martkit.plans.warehouse import upsert

        data = self.transform(self.source(spark))
        if self.mode == "full":
            result = data
        elif self.mode == "upsert":
            current = tables.read_current(spark, target)
            base = current if current is not None else data.limit(0)
            result = upsert(base, data, self.key, list(self.order))
        else:
            raise ValueError(f"unknown load mode: {self.mode}")
        v = tables.write_version(result, target)
        return spark.read.parquet(tables.version_path(target, v))


def orders_etl_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = EtlJob(source=lambda s: table(s, tables_dir, "shop_orders").select(*ORDER_COLUMNS),
                 steps=[normalize_status_step, tax_step], mode="upsert")
    return job.run(spark, workspace(spark, "orders_target"))


# ---------------------------------------------------------------------------------------------
# Daily revenue, restated when orders change.

MART_DAILY_REVENUE_SQL = r"""
WITH o AS (SELECT created_at::DATE AS order_date, amount, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
           FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC NULLS LAST,
             amount DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE status = 'paid') AS paid_orders,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0)::BIGINT AS paid_amount,
  coalesce(sum(amount) FILTER (WHERE status = 'refund'), 0)::BIGINT AS refund_amount,
  coalesce(sum(amount) FILTER (WHERE status IN ('paid', 'refund')), 0)::BIGINT AS net_amount
FROM o GROUP BY order_date
"""

REVENUE = "orders bigint, paid_orders bigint, paid_amount bigint, refund_amount bigint, net_amount bigint, order_date date"


def daily_revenue(latest: DataFrame) -> DataFrame:
    """Orders and money per day of creation, from one row per order."""
    status, amount = normalized_status("status"), F.coalesce("amount", F.lit(0))
    paid, refund = (F.sum(F.when(status == s, amount).otherwise(0)) for s in ("paid", "refund"))
    return latest.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(status == "paid").alias("paid_orders"),
        paid.alias("paid_amount"), refund.alias("refund_amount"), (paid + refund).alias("net_amount"))


def load_daily_revenue(spark: SparkSession, path: str, feed: DataFrame) -> None:
    """Take a part of the order feed into the revenue mart below ``path``.

    The latest row of every order is kept beside the mart.  Only the days on which a changed
    order lay, or lies now, are rewritten; a day that lost its last order is written with
    ``orders`` 0, which reading leaves out.  Taking in the same rows again changes nothing.
    """
    order = ["updated_at", "status", "amount", "created_at"]
    new = latest_per_key(feed.select("order_id", *order), "order_id", order)
    stored, ids = f"{path}/orders", new.select("order_id")
    before = {r[0] for r in read_rows_of(ids, stored, "order_id", new.schema).select(F.to_date("created_at")).distinct().collect()}
    merge_into_parts(new, stored, "order_id", new.schema, lambda rows, more: latest_per_key(rows.unionByName(more), "order_id", order))
    latest = read_parts(spark, stored, new.schema)

    after = read_rows_of(ids, stored, "order_id", new.schema).select(F.to_date("created_at").alias("order_date")).distinct()
    dates = sorted(before | {r.order_date for r in after.collect()})  # one row per day
    rows = daily_revenue(latest.where(F.to_date("created_at").isin(dates)))
    rows = spark.createDataFrame([(d,) for d in dates], "order_date date").join(rows, "order_date", "left").fillna(0)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(f"{path}/days"))


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVENUE).parquet(f"{path}/days").where("orders > 0").select(
        "order_date", "orders", "paid_orders", "paid_amount", "refund_amount", "net_amount")


def mart_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order feed in three parts, by time of update, and read the mart."""
    path, feed = workspace(spark, "mart_daily_revenue"), table(spark, tables_dir, "shop_orders")
    spring, summer = (F.lit(dt.datetime(2024, month, 1)) for month in (3, 6))
    at = F.col("updated_at")
    for part in (at < spring, (at >= spring) & (at < summer), at >= summer):
        load_daily_revenue(spark, path, feed.where(part))
    return read_daily_revenue(spark, path)


# ---------------------------------------------------------------------------------------------
# A partner's order export: times and amounts as text in mixed forms.

def read_partner_orders(lines: DataFrame) -> DataFrame:
    """Add exact ``ordered_at`` (UTC) and ``amount`` to the export's texts, and ``error``.

    A row whose time (``invalid_ordered_at``) or amount (``invalid_amount``) cannot be read has
    neither value.
    """
    at, amount = parse_mixed_timestamp("ordered_at_text"), parse_amount("amount_text")
    error = F.when(at.isNull(), "invalid_ordered_at").when(amount.isNull(), "invalid_amount")
    return (lines.select("order_id", "ordered_at_text", "amount_text", error.alias("error"), at.alias("ordered_at"), amount.alias("amount"))
            .select("order_id", "ordered_at_text", "amount_text",
                    *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("ordered_at", "amount")], "error"))


def import_partner_orders(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Read the export once, write its clean and its quarantined rows, and return all of them."""
    read = read_partner_orders(lines)
    read.write.parquet(f"{path}/read")
    read = spark.read.schema(read.schema).parquet(f"{path}/read")
    read.where("error is null").select("order_id", "ordered_at", "amount").write.parquet(f"{path}/clean")
    read.where("error is not null").select("order_id", "ordered_at_text", "amount_text", "error").write.parquet(f"{path}/quarantine")
    return read
