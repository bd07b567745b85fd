"""URL filtering by listed rules and by the reputation of hosts.

A host's share of good pages is estimated from the pages whose outcome is known.  Most hosts
have few or none, so each estimate is shrunk towards that of the registered domain, which is
shrunk towards its suffix (such as com or co.uk), and that towards all pages: each level is the beta prior of the one
below, as strong as the hosts, domains or suffixes under it are alike.  A page is blocked if
even the upper bound of its host's posterior is too low, so unknown hosts stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.staging import saved
from martkit.session import table


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, from a path on."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

#: Suffixes of several labels under which anyone can register a domain.
SUFFIXES = tuple(f"{second}.{top}" for top, seconds in {
    "ar": "com net org", "au": "com net org edu gov id", "br": "com net org gov edu", "cn": "com net org gov edu ac", "hk": "com net org edu gov",
    "id": "co or ac go web", "il": "co org ac gov net", "in": "co net org ac gov firm gen ind", "jp": "co ne or ac ad ed go gr lg",
    "kr": "co ne or re pe go ac", "mx": "com net org edu gob", "my": "com net org edu gov", "nz": "co net org ac govt school geek",
    "pl": "com net org edu gov", "sg": "com net org edu gov", "th": "co in or ac go", "tr": "com net org edu gov gen", "tw": "com net org edu gov idv",
    "ua": "com net org edu gov", "uk": "co org me ltd plc net ac gov sch nhs", "vn": "com net org edu gov", "za": "co net org ac gov web",
}.items() for second in seconds.split())


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), F.lit("://"))
    return F.coalesce(F.when(at > 0, F.substr(F.col(url), at + 3)), F.lit(""))


def host(url: str) -> Column:
    """The host of a URL, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path(url: str) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule for columns ``host`` and ``path``, as ``(rule, verdict)``; null without one."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """How many pages a prior for ``groups(n, good)`` is worth, from how far their shares differ.

    The moment estimate of a beta-binomial: shares that differ no more than chance makes them
    give a strong prior.
    """
    total = F.sum("n")
    r = groups.where("n > 0").agg(total.alias("n"), (F.sum("good") / total).alias("p"), F.count("*").alias("k"),
                                  F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("gg")).first()
    chance = r.p * (1 - r.p) if r.n else 0.0
    free = r.n - r.nn / r.n - (r.k - 1) if r.n else 0.0
    if not chance or free <= 0:
        return 10.0
    alike = (r.gg - r.n * r.p**2 - chance * (r.k - 1)) / (chance * free)
    return 1 / min(max(alike, 1e-3), 0.9) - 1


def _last_labels(n: Column) -> Column:
    labels = F.split("host", r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")


def suffix_labels(suffixes: Sequence[str]) -> Column:
    """How many labels the longest suffix of column ``host`` has; 1 if none is listed."""
    found = F.lit(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        found = F.when(_last_labels(F.lit(n)).isin([s for s in suffixes if s.count(".") + 1 == n]), n).otherwise(found)
    return found


def reputations(pages: DataFrame, bound: float = 1.645, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``(host, n, good, share, upper)`` from ``pages(host, good)``: posterior mean and upper bound.

    ``good`` is true or false for pages with a known outcome, else null.  ``bound`` is the
    distance of the upper bound in standard deviations.  A registered domain is one label more
    than the longest of ``suffixes`` that the host ends with, or than its last label.
    """
    hosts = saved(pages.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")), "host-outcomes")
    hosts = hosts.withColumn("_labels", suffix_labels(suffixes))
    hosts = hosts.select("host", "n", "good", _last_labels(F.col("_labels") + 1).alias("domain"), _last_labels(F.col("_labels")).alias("suffix"))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(*sums).first()

    def shrunk(groups: DataFrame, prior: Column) -> Column:
        weight = _strength(groups)
        return (F.col("good") + weight * prior) / (F.col("n") + weight)

    everywhere = F.lit(((overall.good or 0) + 1) / ((overall.n or 0) + 2))
    suffix_shares = suffixes.select("suffix", shrunk(suffixes, everywhere).alias("of_suffix"))
    domain_shares = domains.join(suffix_shares, "suffix").select("domain", shrunk(domains, F.col("of_suffix")).alias("of_domain"))
    share, pages_worth = shrunk(hosts, F.col("of_domain")), F.col("n") + _strength(hosts) + 1
    return (hosts.join(domain_shares, "domain").withColumn("share", share)
            .select("host", "n", "good", "share", (F.col("share") + bound * F.sqrt(F.col("share") * (1 - F.col("share")) / pages_worth)).alias("upper")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url", good: str = "good", least_share: float = 0.5,
               suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``share`` and ``upper``, replacing such columns.

    The longest fitting rule decides, if any; else a page is blocked where the upper bound of
    its host's share of good pages is below ``least_share``.  A null URL has an empty host.
    ``rules`` and ``suffixes`` are short lists; ``good`` names the column of known outcomes.
    """
    new = ("host", "path", "rule", "verdict", "share", "upper")
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in new], host(url).alias("host"), path(url).alias("path"))
    known = saved(reputations(kept.select("host", F.col(good).alias("good")), suffixes=suffixes).select("host", "share", "upper"), "reputations")
    verdict = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    judged = kept.join(known, "host").withColumn("_rule", matching_rule(rules))
    return judged.select(*kept.columns, F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict"), "share", "upper")


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's path ends with the number of the document that it shows, whose label, if it has
    one, is the page's outcome: good if of good quality and not toxic.
    """
    number = F.regexp_extract(path("url"), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    pages = table(spark, tables_dir, "pages").select("page_id", "url", number.try_cast("bigint").alias("doc_id"))
    outcomes = table(spark, tables_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    outcomes = outcomes.groupBy("doc_id").agg(F.bool_and("good").alias("good"))
    judged = judge_urls(pages.join(outcomes, "doc_id", "left"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "share", "upper")
