"""Filter pages by the reputation of their host, estimated by empirical Bayes.

The share of bad pages of a host with few labelled pages says little. Its estimate therefore starts from its registered
domain's, that from its suffix's, and that from the share among all labelled pages: each level is a beta prior for the
next, worth as many pages as the spread between its children justifies. A host is blocked only if the lower bound of
its posterior says that too many of its pages are bad. Stated rules come before any estimate. Everything runs in
built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import table_path

MOST_BAD = 0.5
DEVIATIONS = 1.645
PRIOR_PAGES = (2.0, 1000.0)
TWO_PART_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``, as in ``example.net/en/``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for urls without host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``pattern, verdict``; null if none does. Rules are a stated, short list."""
    found = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(children: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """``children`` (``pages, bad``) with ``share``: their bad share, shrunk towards that of their ``parent``.

    The prior's weight in pages comes from the beta-binomial moments of the parent's children: if their shares spread
    no more than chance explains, it is large, and they count as one.
    """
    both = children.join(parents.select(parent, F.col("share").alias("prior")), parent)
    n, p = F.col("pages"), F.col("prior")
    excess = F.sum((F.col("bad") - n * p) ** 2 - n * p * (1 - p))
    pairs = F.sum(n * (n - 1) * p * (1 - p))
    weight = (both.groupBy(parent).agg(excess.alias("excess"), pairs.alias("pairs"))
              .select(parent, F.when(F.col("excess") > 0, F.greatest(F.lit(PRIOR_PAGES[0]), F.least(
                  F.lit(PRIOR_PAGES[1]), F.col("pairs") / F.col("excess") - 1))).otherwise(PRIOR_PAGES[1]).alias("weight")))
    return (both.join(weight, parent)
            .withColumn("share", (F.col("bad") + F.col("weight") * p) / (n + F.col("weight"))))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, pages, bad, share, least``: each host's labelled pages, estimated bad share and its lower bound.

    ``pages`` has ``page_id, url``, ``outcomes`` ``page_id, bad`` (0 or 1). Every host of ``pages`` is returned; one
    without labelled pages has its domain's estimate, and hosts without any labelled relative that of all pages.
    """
    host = url_host(F.col("url"))
    labelled = outcomes.where("bad IN (0, 1)").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = (pages.select("page_id", host.alias("host")).join(labelled, "page_id", "left")
             .groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    parts = F.when(F.substring_index("host", ".", -2).isin(*TWO_PART_SUFFIXES), 2).otherwise(1)
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    hosts = hosts.select("*", last(parts).alias("suffix"), last(parts + 1).alias("domain"), F.lit(0).alias("all"))

    def total(of: DataFrame, *keys: str) -> DataFrame:
        return of.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))

    domains = total(hosts, "domain", "suffix", "all")
    suffixes = total(domains, "suffix", "all")
    everything = total(suffixes, "all").select("all", ((F.col("bad") + 1) / (F.col("pages") + 2)).alias("share"))
    suffixes = _shrunk(suffixes, everything, "all")
    domains = _shrunk(domains.drop("all"), suffixes, "suffix")
    found = _shrunk(hosts.drop("suffix", "all"), domains, "domain")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + F.col("weight") + 1))
    return found.select("host", "pages", "bad", "share", (F.col("share") - DEVIATIONS * spread).alias("least"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES,
                most_bad: float = MOST_BAD) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages``.

    The longest fitting rule decides. Other pages are blocked if their host's share of bad pages is above
    ``most_bad`` even at its lower bound. Urls that are null or have no ``://`` share the empty host.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = host_reputation(pages, outcomes).select("host", "share", "least")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    estimated = F.when(F.col("least") > most_bad, "block").otherwise("allow")
    return (judged.join(hosts, "host").withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.pattern").alias("rule"),
                    F.coalesce("found.verdict", estimated).alias("verdict"), F.col("share").alias("bad_share")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page; a page is bad if the label of its number says low quality or toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).cast("int")
    return judge_pages(spark.read.parquet(table_path(folder, "pages")),
                       labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
