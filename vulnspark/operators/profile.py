"""Profiles, previews and reconciliations of the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.cvss import first_metric_score
from vulnspark.functions.documents import cna, metadata
from vulnspark.functions.numbers import format_count, half_up_ratio, one_decimal_ratio_text
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL, mean_sql
from vulnspark.operators.analytics import latency_population
from vulnspark.operators.silver import core_columns, with_doc
from vulnspark.schema import AFFECTED_RECORD


def core_profile(core: DataFrame) -> DataFrame:
    return core.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("cve_id").alias("unique_cves"),
        F.count("cvss_base_score").alias("records_with_cvss"),
        F.count_if(F.col("state") == "PUBLISHED").alias("published"),
        F.count_if(F.col("state") == "REJECTED").alias("rejected"),
    )


def explode_fanout(affected: DataFrame) -> DataFrame:
    counts = affected.agg(
        F.count_distinct("cve_id").alias("unique_cves"), F.count(F.lit(1)).alias("total_vendor_product_records")
    )
    return counts.withColumn(
        "avg_products_per_cve", half_up_ratio(F.col("total_vendor_product_records"), F.col("unique_cves"))
    )


def silver_summary(core: DataFrame, affected: DataFrame) -> DataFrame:
    """Five labelled lines (Metric, Value) describing both silver tables.

    Two one-row aggregates, combined and unpivoted on the executors.
    """
    core_rows = core.agg(F.count(F.lit(1)).alias("core_rows"))
    affected_stats = affected.agg(
        F.count(F.lit(1)).alias("affected_rows"),
        F.count_distinct("cve_id").alias("affected_cves"),
        F.count_distinct("vendor").alias("vendors"),
    )
    both = core_rows.crossJoin(F.broadcast(affected_stats))
    lines = [
        ("Core CVE Records", format_count(F.col("core_rows"))),
        ("Total Vendor/Product Records", format_count(F.col("affected_rows"))),
        ("Unique CVEs in Affected Products", format_count(F.col("affected_cves"))),
        ("Unique Vendors", format_count(F.col("vendors"))),
        ("Avg Products per CVE", one_decimal_ratio_text(F.col("affected_rows"), F.col("affected_cves"))),
    ]
    return both.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("Metric"), v.alias("Value")) for k, v in lines]))
    )


def layer_counts(bronze: DataFrame, core: DataFrame, affected: DataFrame) -> DataFrame:
    def count(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("layer"), "rows")

    return count(bronze, "Bronze").unionByName(count(core, "Silver Core")).unionByName(
        count(affected, "Silver Products")
    )


def expected_layer_counts(bronze: DataFrame) -> DataFrame:
    """The rows that each layer holds once it is built from bronze, from one pass over it."""
    entries = F.filter(cna("affected"), lambda e: e["vendor"].isNotNull() | e["product"].isNotNull())
    totals = with_doc(bronze, AFFECTED_RECORD).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(F.size(F.coalesce(entries, F.array()))), F.lit(0)).alias("entries")
    )
    layers = {"Bronze": "records", "Silver Core": "records", "Silver Products": "entries"}
    rows = [F.struct(F.lit(layer).alias("layer"), F.col(count).alias("rows")) for layer, count in layers.items()]
    return totals.select(F.inline(F.array(*rows)))


def bronze_preview(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The first n bronze rows by id, raw publication string and state."""
    projected = with_doc(bronze).select(
        metadata("cveId").alias("CVE_ID"),
        metadata("datePublished").alias("Published"),
        metadata("state").alias("State"),
    )
    return projected.orderBy(
        F.asc_nulls_first("CVE_ID"), F.asc_nulls_first("Published"), F.asc_nulls_first("State")
    ).limit(n)


def core_preview(core: DataFrame, n: int = 5) -> DataFrame:
    projected = core.select(
        "cve_id",
        "state",
        "date_published",
        "cvss_base_score",
        "cvss_severity",
        F.substring("description", 1, 80).alias("description_preview"),
    )
    return projected.orderBy(F.asc_nulls_first("cve_id")).limit(n)


def affected_preview(affected: DataFrame, n: int = 10) -> DataFrame:
    named = affected.where(F.col("vendor").isNotNull()).select("cve_id", "vendor", "product")
    return named.orderBy(
        F.asc_nulls_first("cve_id"), F.asc_nulls_first("vendor"), F.asc_nulls_first("product")
    ).limit(n)


def assigner_volume(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze records per numbering authority, named from the registry.

    Records are counted per authority id first (two-phase aggregate), so the
    join only sees one row per authority; the registry join is an ordinary
    equi-join that the planner may broadcast once it knows the registry is
    small.  A hot authority is spread by the partial aggregate.
    """
    score, _ = first_metric_score(cna("metrics"))
    counts = with_doc(bronze).groupBy(metadata("assignerOrgId").alias("assigner_org_id")).agg(
        F.count(F.lit(1)).alias("records"), F.count(score).alias("scored")
    )
    names = registry.select(F.col("org_id"), "short_name", "org_type")
    joined = counts.join(names, counts["assigner_org_id"] == names["org_id"], "left")
    return joined.select("assigner_org_id", "short_name", "org_type", "records", "scored")



# DuckDB statements of the profiles, over the layers of SILVER_TABLES_SQL.
CORE_PROFILE_SQL = SILVER_TABLES_SQL + """
SELECT count(*) AS total_records, count(DISTINCT cve_id) AS unique_cves,
       count(cvss_base_score) AS records_with_cvss,
       count(*) FILTER (WHERE state = 'PUBLISHED') AS published,
       count(*) FILTER (WHERE state = 'REJECTED') AS rejected
FROM core
"""

EXPLODE_FANOUT_SQL = SILVER_TABLES_SQL + f"""
SELECT count(DISTINCT cve_id) AS unique_cves, count(*) AS total_vendor_product_records,
       {mean_sql('100 * count(*)', 'count(DISTINCT cve_id)', 100)} AS avg_products_per_cve
FROM affected
"""

SILVER_SUMMARY_SQL = SILVER_TABLES_SQL + """
, a AS (SELECT count(*) AS n, count(DISTINCT cve_id) AS c, count(DISTINCT vendor) AS v FROM affected),
k AS (SELECT count(*) AS n FROM core),
tenths AS (SELECT CASE WHEN c > 0 THEN (20 * n + c) // (2 * c) END AS t FROM a)
SELECT 'Core CVE Records' AS Metric, format('{:,}', k.n) AS Value FROM k
UNION ALL SELECT 'Total Vendor/Product Records', format('{:,}', n) FROM a
UNION ALL SELECT 'Unique CVEs in Affected Products', format('{:,}', c) FROM a
UNION ALL SELECT 'Unique Vendors', format('{:,}', v) FROM a
UNION ALL SELECT 'Avg Products per CVE', CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) FROM tenths
"""

LAYER_COUNTS_SQL = SILVER_TABLES_SQL + """
SELECT 'Bronze' AS layer, count(*) AS rows FROM bronze
UNION ALL SELECT 'Silver Core', count(*) FROM core
UNION ALL SELECT 'Silver Products', count(*) FROM affected
"""

BRONZE_PREVIEW_SQL = SILVER_TABLES_SQL + """
SELECT cve_id AS CVE_ID, published_raw AS Published, state AS State FROM bronze
ORDER BY CVE_ID NULLS FIRST, Published NULLS FIRST, State NULLS FIRST LIMIT 10
"""

CORE_PREVIEW_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, state, date_published, cvss_base_score, cvss_severity,
       substring(description, 1, 80) AS description_preview
FROM core ORDER BY cve_id NULLS FIRST LIMIT 5
"""

AFFECTED_PREVIEW_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, vendor, product FROM affected WHERE vendor IS NOT NULL
ORDER BY cve_id NULLS FIRST, vendor NULLS FIRST, product NULLS FIRST LIMIT 10
"""

ASSIGNER_VOLUME_SQL = SILVER_TABLES_SQL + """
, per_org AS (
  SELECT json_extract_string(doc, '$.cveMetadata.assignerOrgId') AS assigner_org_id,
         count(*) AS records, count(cvss_base_score) AS scored
  FROM core GROUP BY 1
)
SELECT p.assigner_org_id, r.short_name, r.org_type, p.records, p.scored
FROM per_org p LEFT JOIN cna_registry r ON r.org_id = p.assigner_org_id
"""


def assigner_latency(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Days from reservation to publication per numbering authority.

    Population as in publication_latency (both dates, published not before
    reserved; UTC calendar days).  Aggregated per authority id before the
    registry join, so the join sees one row per authority.
    """
    rows = with_doc(bronze).select(metadata("assignerOrgId").alias("assigner_org_id"), *core_columns())
    days = latency_population(rows)
    per_org = days.groupBy("assigner_org_id").agg(
        F.count(F.lit(1)).alias("records"),
        half_up_ratio(F.sum("days"), F.count("days")).alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
    )
    names = registry.select("org_id", "short_name")
    joined = per_org.join(names, per_org["assigner_org_id"] == names["org_id"], "left")
    return joined.select("assigner_org_id", "short_name", "records", "avg_days", "max_days")


ASSIGNER_LATENCY_SQL = SILVER_TABLES_SQL + f"""
, pop AS (
  SELECT json_extract_string(doc, '$.cveMetadata.assignerOrgId') AS assigner_org_id,
         CAST(date_diff('day', CAST(date_reserved AS DATE), CAST(date_published AS DATE)) AS BIGINT) AS days
  FROM core
  WHERE date_published IS NOT NULL AND date_reserved IS NOT NULL AND date_published >= date_reserved
), per_org AS (
  SELECT assigner_org_id, count(*) AS records, {mean_sql('sum(days)', 'count(*)')} AS avg_days,
         CAST(max(days) AS INTEGER) AS max_days
  FROM pop GROUP BY assigner_org_id
)
SELECT p.assigner_org_id, r.short_name, p.records, p.avg_days, p.max_days
FROM per_org p LEFT JOIN cna_registry r ON r.org_id = p.assigner_org_id
"""
