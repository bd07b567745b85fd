"""Accounts that probably belong to the same person, found by the addresses and devices they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.validation import is_basic_email, is_uuid
from martkit.operators.components import connected_components
from martkit.session import table
from martkit.sources.tables import saved

LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE mail AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS key
  FROM (SELECT user_id, email FROM learners UNION ALL SELECT user_id, email FROM learner_changes)),
k AS (SELECT user_id, 'address ' || key AS key FROM mail WHERE strpos(key, '@') > 1
  UNION SELECT user_id, 'device ' || lower(client_id) FROM activity_log
  WHERE regexp_full_match(client_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
pairs AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM k a JOIN k b ON a.key = b.key WHERE a.user_id <> b.user_id),
reach AS (SELECT a, b FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON pairs.a = reach.b),
g AS (SELECT a AS user_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM g
"""


def account_keys(learners: DataFrame, changes: DataFrame, activity: DataFrame) -> DataFrame:
    """``(user_id, kind, key)``: each usable address, former ones included, and device of an account, once."""
    emails = learners.select("user_id", "email").unionAll(changes.select("user_id", "email"))
    addresses = (emails.select("user_id", F.lit("address").alias("kind"), F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("key"))
                 .where(is_basic_email("key")))
    devices = activity.where(is_uuid("client_id")).select("user_id", F.lit("device").alias("kind"), F.lower("client_id").alias("key"))
    return addresses.unionAll(devices).distinct()


def linked_accounts(keys: DataFrame) -> DataFrame:
    """``(user_id, group_id, accounts)`` for each account that shares a key with others, directly or through them.

    ``group_id`` is the smallest account of the group.  An account is linked to the smallest one
    with the same key, so a key of many accounts gives as many links, not all their pairs.
    """
    keys = saved(keys, "account_keys")
    first = keys.groupBy("kind", "key").agg(F.min("user_id").alias("first"))
    links = keys.join(first, ["kind", "key"]).where("user_id <> first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    groups = saved(connected_components(links), "account_groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "accounts")


def linked_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_accounts(account_keys(*(table(spark, tables_dir, t) for t in ("learners", "learner_changes", "activity_log"))))
