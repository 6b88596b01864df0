"""Judge web pages by the reputation of their hosts.

Some pages have a known outcome (good or bad).  A host's share of good pages
is estimated from its own outcomes and, where those are few, from the host's
registered domain, that domain's suffix, and all pages: the estimate of each
level is the prior of the level below.  How strongly a prior counts is learned
too: the more alike the members of a level are, the more it counts
(beta-binomial model, strength from the intra-class correlation).  A host is
blocked when even the upper bound of its share of good pages is low, so a host
with few outcomes gets the benefit of the doubt.

Rules written by hand go before the reputation.  A rule names a host, which
stands for its subdomains too, and the start of a path; the longest rule that
fits a page decides.

A url without ``://``, or a null one, has an empty host and path; such pages
are judged together, like one more host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.quality_rules import base_failed, measures
from vulnspark.llm.statistics import text_statistics
from vulnspark.llm.tables import sized, stored

LEAST_GOOD = 0.5
"""A host is blocked when its share of good pages is surely below this."""

DEVIATIONS = 2.0

#: Suffixes of two parts under which domains are registered.
LONG_SUFFIXES = (
    "ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx",
    "com.sg", "com.tr", "com.tw", "gov.au", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)


@dataclass(frozen=True)
class Rule:
    """Block or allow the pages of a host whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of rule and verdict of the longest fitting rule, or null.

    Meant for lists kept by hand; the check grows with the number of rules.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix below which it is registered."""
    plain = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    long = F.substring_index(plain, ".", -2).isin(*LONG_SUFFIXES)
    return (
        F.when(long, F.substring_index(plain, ".", -3)).otherwise(F.substring_index(plain, ".", -2)),
        F.when(long, F.substring_index(plain, ".", -2)).otherwise(F.substring_index(plain, ".", -1)),
    )


def strength(members: DataFrame) -> DataFrame:
    """How many outcomes the common rate of some members is worth, as one row.

    ``members`` has seen and good; the intra-class correlation compares how
    much the rates differ between members with what chance alone would do.
    """
    rate = F.col("good") / F.col("seen")
    sums = members.where("seen > 0").agg(
        F.count("*").alias("k"),
        F.sum("seen").cast("double").alias("n"),
        F.sum(F.col("seen").cast("double") * F.col("seen")).alias("squares"),
        F.sum("good").cast("double").alias("good"),
        F.sum(F.col("good") * rate).alias("between"),
        F.sum(F.col("good") * (1 - rate)).alias("within"),
    )
    between = (F.col("between") - F.col("good") * F.col("good") / F.col("n")) / (F.col("k") - 1)
    within = F.col("within") / F.greatest(F.col("n") - F.col("k"), F.lit(1.0))
    usual = (F.col("n") - F.col("squares") / F.col("n")) / (F.col("k") - 1)
    alike = F.try_divide(between - within, between + (usual - 1) * within)
    bounded = F.least(F.greatest(F.coalesce(alike, F.lit(0.01)), F.lit(0.001)), F.lit(0.5))
    return sums.select(F.when(F.col("k") > 1, 1 / bounded - 1).otherwise(F.lit(10.0)).alias("strength"))


def _shrink(members: DataFrame, prior: Column) -> DataFrame:
    """Add ``mean`` and ``weight``: each member's rate, drawn towards its prior."""
    with_strength = members.crossJoin(F.broadcast(strength(members)))  # one row
    weight = F.col("seen") + F.col("strength")
    return with_strength.withColumn("mean", (F.col("good") + F.col("strength") * prior) / weight).withColumn("weight", weight)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """host, mean and weight (of the evidence) from rows of host and good (boolean or null)."""
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("good").alias("seen"), F.count_if("good").alias("good"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "seen", "good")
    )
    total = [F.sum("seen").alias("seen"), F.sum("good").alias("good")]
    everything = hosts.agg(((F.sum("good") + 1) / (F.sum("seen") + 2)).alias("prior"))
    suffixes = _shrink(hosts.groupBy("suffix").agg(*total).crossJoin(F.broadcast(everything)), F.col("prior"))  # one row
    domains = hosts.groupBy("suffix", "domain").agg(*total).join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    domains = _shrink(domains, F.col("prior")).select("suffix", "domain", F.col("mean").alias("prior"))
    return _shrink(hosts.join(domains, ["suffix", "domain"]), F.col("prior")).select("host", "mean", "weight")


def reputation_verdict() -> Column:
    """``block`` if the upper bound of the share of good pages is low, else ``allow``."""
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return F.when(F.col("mean") + DEVIATIONS * deviation < LEAST_GOOD, "block").otherwise("allow")


def page_text(html: Column) -> Column:
    """The words of a page without scripts, styles, comments and tags.

    What is never closed ends with the page, as in a browser, so the page is
    read once from left to right however broken it is.
    """
    ended = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*(?:>|\z)"
    return F.regexp_replace(html, ended, " ")


def page_outcome(html: Column) -> Column:
    """Whether a page's text reads like prose; null for a page without html."""
    counts = text_statistics(page_text(html))
    found = measures(counts)
    return F.when(html.isNotNull(), ~base_failed(counts) & (found["symbols"] < 0.2) & (found["capitals"] < 0.5))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of pages with page_id, url and good."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    placed = stored(parts)
    reputation = sized(stored(host_reputation(placed)))
    judged = placed.join(reputation, "host").withColumn("chosen", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("chosen.verdict"), reputation_verdict())
    return judged.select("page_id", "host", "path", F.col("chosen.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the table ``pages`` in a folder; the outcomes come from the pages' own text."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_pages(pages.select("page_id", "url", page_outcome(F.col("html")).alias("good")))
