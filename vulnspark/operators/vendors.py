"""Vendor-level analyses that combine core and affected.

core and affected join on cve_id.  Every analysis first reduces affected to
distinct (cve_id, vendor) pairs — repeated entries never add — and projects
core to the two or three columns it needs, so the shuffle join moves narrow
rows.  Aggregations per vendor are two-phase (partial, then final), which
keeps a vendor named by a tenth of all rows from landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.dates import utc_month, utc_year
from vulnspark.functions.numbers import half_up_mean, thousandths
from vulnspark.operators.analytics import vendor_counts
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL, mean_sql


def vendor_cve_pairs(affected: DataFrame) -> DataFrame:
    """Distinct (cve_id, vendor) among rows that name a vendor."""
    return affected.where(F.col("vendor").isNotNull()).select("cve_id", "vendor").distinct()


def vendor_severity_breakdown(core: DataFrame, affected: DataFrame) -> DataFrame:
    labelled = core.where(F.col("cvss_severity").isNotNull()).select("cve_id", "cvss_severity")
    joined = vendor_cve_pairs(affected).join(labelled, "cve_id")
    return joined.groupBy("vendor", "cvss_severity").agg(F.count_distinct("cve_id").alias("cve_count"))


def vendor_monthly_counts(core: DataFrame, affected: DataFrame) -> DataFrame:
    dated = core.where(F.col("date_published").isNotNull()).select(
        "cve_id",
        utc_year(F.col("date_published")).cast("int").alias("year"),
        utc_month(F.col("date_published")).cast("int").alias("month"),
    )
    joined = vendor_cve_pairs(affected).join(dated, "cve_id")
    return joined.groupBy("vendor", "year", "month").agg(F.count_distinct("cve_id").alias("cve_count"))


def vendor_avg_score(core: DataFrame, affected: DataFrame) -> DataFrame:
    """Per vendor, over its distinct scored CVEs; one that core repeats counts once, with its highest score."""
    scores = core.where(F.col("cvss_base_score").isNotNull())
    scored = scores.groupBy("cve_id").agg(F.max("cvss_base_score").alias("cvss_base_score"))
    joined = vendor_cve_pairs(affected).join(scored, "cve_id")
    grouped = joined.groupBy("vendor").agg(
        F.count_distinct("cve_id").alias("scored_cves"),
        F.count(F.lit(1)).alias("__n"),
        F.sum(thousandths(F.col("cvss_base_score"))).alias("__s"),
        F.max("cvss_base_score").alias("max_score"),
    )
    return grouped.select(
        "vendor", "scored_cves", half_up_mean(F.col("__s"), F.col("__n")).alias("avg_score"), "max_score"
    )


def vendor_first_last_seen(core: DataFrame, affected: DataFrame) -> DataFrame:
    joined = vendor_cve_pairs(affected).join(core.select("cve_id", "date_published"), "cve_id")
    return joined.groupBy("vendor").agg(
        F.count_distinct("cve_id").alias("cve_count"),
        F.min("date_published").alias("first_published"),
        F.max("date_published").alias("last_published"),
    )


def cve_vendor_fanout(core: DataFrame, affected: DataFrame) -> DataFrame:
    """Histogram: number of core ids per count of distinct vendors they name.

    Vendors per id are counted on affected alone, then left-joined to core
    ids so ids without vendors count as 0; repeated core ids count per row.
    """
    per_cve = vendor_cve_pairs(affected).groupBy("cve_id").agg(F.count(F.lit(1)).alias("v"))
    ids = core.select("cve_id")
    with_v = ids.join(per_cve, "cve_id", "left").select(
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("vendors_per_cve")
    )
    return with_v.groupBy("vendors_per_cve").agg(F.count(F.lit(1)).alias("cves")).orderBy("vendors_per_cve")


VENDORS_PER_TASK = 100
"""Vendors of one record that are paired with all its vendors by one task."""


def vendor_shared_cves(affected: DataFrame) -> DataFrame:
    """Every pair of vendors that some record names together, with shared and own record counts.

    Records with one vendor pair nothing and drop out first.  A record with
    many vendors makes as many pairs as their number squared, so its vendors
    are dealt to groups of about VENDORS_PER_TASK; each group meets all vendors of
    the record in a task of its own.  Pairs are counted before they are shuffled.
    """
    pairs = vendor_cve_pairs(affected.where(F.col("cve_id").isNotNull()))
    several = pairs.groupBy("cve_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = F.ceil(F.col("n") / VENDORS_PER_TASK).cast("int")
    named = pairs.join(several, "cve_id").withColumn("groups", groups)
    first = named.select("cve_id", F.col("vendor").alias("vendor_a"), F.pmod(F.xxhash64("vendor"), "groups").cast("int").alias("part"))
    second = named.select("cve_id", F.col("vendor").alias("vendor_b"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    together = first.join(second, ["cve_id", "part"]).where("vendor_a < vendor_b")
    shared = together.groupBy("vendor_a", "vendor_b").agg(F.count(F.lit(1)).alias("shared_cves"))
    totals = pairs.groupBy("vendor").agg(F.count(F.lit(1)).alias("cves"))
    for side in ("a", "b"):
        shared = shared.join(totals.select(F.col("vendor").alias(f"vendor_{side}"), F.col("cves").alias(f"cves_{side}")), f"vendor_{side}")
    return shared.select("vendor_a", "vendor_b", "shared_cves", "cves_a", "cves_b")


def duplicate_affected_entries(affected: DataFrame) -> DataFrame:
    """(cve_id, vendor, product) groups listed more than once; nulls group together."""
    grouped = affected.groupBy("cve_id", "vendor", "product").agg(F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("rows") > 1)


# DuckDB statements of the vendor analyses, over the layers of SILVER_TABLES_SQL.
_PAIRS = """
, pairs AS (SELECT DISTINCT cve_id, vendor FROM affected WHERE vendor IS NOT NULL)
"""

VENDOR_SEVERITY_BREAKDOWN_SQL = SILVER_TABLES_SQL + _PAIRS + """
SELECT p.vendor, c.cvss_severity, count(DISTINCT p.cve_id) AS cve_count
FROM pairs p JOIN core c ON p.cve_id = c.cve_id WHERE c.cvss_severity IS NOT NULL
GROUP BY p.vendor, c.cvss_severity
"""

VENDOR_SHARED_CVES_SQL = SILVER_TABLES_SQL + _PAIRS + """
, totals AS (SELECT vendor, count(cve_id) AS cves FROM pairs GROUP BY vendor),
shared AS (
  SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) AS shared_cves
  FROM pairs a JOIN pairs b ON a.cve_id = b.cve_id AND a.vendor < b.vendor GROUP BY 1, 2
)
SELECT vendor_a, vendor_b, shared_cves, a.cves AS cves_a, b.cves AS cves_b
FROM shared JOIN totals a ON a.vendor = vendor_a JOIN totals b ON b.vendor = vendor_b
"""

VENDOR_MONTHLY_COUNTS_SQL = SILVER_TABLES_SQL + _PAIRS + """
SELECT p.vendor, CAST(year(c.date_published) AS INTEGER) AS year, CAST(month(c.date_published) AS INTEGER) AS month,
       count(DISTINCT p.cve_id) AS cve_count
FROM pairs p JOIN core c ON p.cve_id = c.cve_id WHERE c.date_published IS NOT NULL
GROUP BY 1, 2, 3
"""

VENDOR_AVG_SCORE_SQL = SILVER_TABLES_SQL + _PAIRS + f"""
SELECT p.vendor, count(DISTINCT p.cve_id) AS scored_cves,
       {mean_sql('sum(CAST(round(c.cvss_base_score * 1000) AS BIGINT))', 'count(*)', 1000)} AS avg_score,
       max(c.cvss_base_score) AS max_score
FROM pairs p JOIN (SELECT cve_id, max(cvss_base_score) AS cvss_base_score FROM core GROUP BY cve_id) c ON p.cve_id = c.cve_id
WHERE c.cvss_base_score IS NOT NULL GROUP BY p.vendor
"""

VENDOR_FIRST_LAST_SEEN_SQL = SILVER_TABLES_SQL + _PAIRS + """
SELECT p.vendor, count(DISTINCT p.cve_id) AS cve_count,
       min(c.date_published) AS first_published, max(c.date_published) AS last_published
FROM pairs p JOIN core c ON p.cve_id = c.cve_id GROUP BY p.vendor
"""

CVE_VENDOR_FANOUT_SQL = SILVER_TABLES_SQL + _PAIRS + """
, per_cve AS (SELECT cve_id, count(*) AS v FROM pairs GROUP BY cve_id)
SELECT CAST(coalesce(p.v, 0) AS BIGINT) AS vendors_per_cve, count(*) AS cves
FROM core c LEFT JOIN per_cve p ON c.cve_id = p.cve_id GROUP BY 1 ORDER BY 1
"""

DUPLICATE_AFFECTED_ENTRIES_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, vendor, product, count(*) AS rows FROM affected
GROUP BY cve_id, vendor, product HAVING count(*) > 1
"""


def vendor_name_variants(affected: DataFrame) -> DataFrame:
    """Vendor strings that differ only by case or surrounding spaces.

    Counts are per exact vendor string first (two-phase, skew-safe), so the
    grouping on the folded name only sees one row per distinct string.  One
    row per exact string whose folded name (lower case, spaces trimmed) has
    more than one spelling: vendor_key, vendor, rows, cves.
    """
    per_vendor = (
        affected.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cve_id").alias("cves"))
        .withColumn("vendor_key", F.lower(F.trim(F.col("vendor"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("vendor_key"))
    return per_vendor.withColumn("spellings", spellings).where("spellings > 1").select("vendor_key", "vendor", "rows", "cves")


VENDOR_NAME_VARIANTS_SQL = SILVER_TABLES_SQL + """
, per_vendor AS (
  SELECT vendor, lower(trim(vendor)) AS vendor_key, count(*) AS rows, count(DISTINCT cve_id) AS cves
  FROM affected WHERE vendor IS NOT NULL GROUP BY vendor
)
SELECT vendor_key, vendor, rows, cves FROM per_vendor
WHERE vendor_key IN (SELECT vendor_key FROM per_vendor GROUP BY vendor_key HAVING count(*) > 1)
"""


def vendor_alias_ranking(affected: DataFrame, n: int = 25) -> DataFrame:
    """The n top vendors with case and outer white space folded, beside their best exact spelling.

    Only the n spellings shown are placed in the exact ranking, each by
    counting the spellings up to it, so nothing is ranked as a whole.
    """
    folded = F.lower(F.regexp_replace("vendor", r"(?U)\A\s+|\s+\z", ""))
    merged = vendor_counts(affected.withColumn("vendor", folded))
    order = [F.desc("vulnerability_count"), F.asc("vendor")]
    top = merged.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))

    exact = vendor_counts(affected).select(F.struct((-F.col("vulnerability_count")).alias("rank"), "vendor").alias("place"), folded.alias("alias"))
    best = exact.groupBy("alias").agg(F.min("place").alias("best"), F.count("*").alias("spellings"))
    shown = best.join(F.broadcast(top), best["alias"] == top["vendor"])  # n rows
    placed = exact.select("place").join(F.broadcast(shown), F.col("place") <= F.col("best"))
    columns = ["position", "vendor", "vulnerability_count", "affected_products_count", "spellings", "best"]
    return placed.groupBy(*columns).agg(F.count("*").cast("int").alias("exact_position")).select(
        *columns[:-1], F.col("best.vendor").alias("exact_vendor"), "exact_position", (-F.col("best.rank")).alias("exact_count")
    ).orderBy("position")
