"""How records are attacked, who is attacked, and which weaknesses are behind it.

All reports count the newest version of each record.  They read parts of a
document that the silver tables leave out (attack vectors, enrichment by other
parties, weakness types), so they parse it with a schema of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.cvss import first_metric_score
from vulnspark.functions.dates import utc_year
from vulnspark.functions.documents import DOC, cna, metadata
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL, layers_sql
from vulnspark.operators.silver import latest_records
from vulnspark.schema import THREAT_RECORD

SSVC = "ssvc"
"""Type of the metrics that tell whether a vulnerability is being exploited."""


def vector_value(vector: Column, name: str) -> Column:
    """The value of one part of a CVSS vector such as CVSS:3.1/AV:N/AC:L; null when it has none."""
    parts = F.filter(F.split(vector, "/"), lambda part: F.substring_index(part, ":", 1) == name)
    first = F.get(parts, 0)
    return F.when(first.contains(":"), F.substring(first, len(name) + 2, 2**31 - 1))


def attack_profile(feed: DataFrame, year: int = 2024) -> DataFrame:
    """Records per attack vector, privileges required and user interaction, nulls included.

    The vector is the first metrics element's, from CVSS 3.1, else 3.0.
    """
    first = F.get(cna("metrics"), 0)
    vector = F.coalesce(first["cvssV3_1"]["vectorString"], first["cvssV3_0"]["vectorString"])
    latest = latest_records(feed, [vector.alias("vector")], year, THREAT_RECORD)
    dimensions = {"attack_vector": "AV", "privileges_required": "PR", "user_interaction": "UI"}
    parts = latest.select(*[vector_value(F.col("vector"), part).alias(name) for name, part in dimensions.items()])
    return parts.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("cve_count"))


def exploitation_statuses() -> Column:
    """The distinct exploitation statuses that any party gives a record."""
    metrics = F.flatten(F.filter(F.transform(f"{DOC}.containers.adp", lambda a: a["metrics"]), lambda m: m.isNotNull()))
    assessed = F.filter(metrics, lambda m: m["other"]["type"] == SSVC)
    statuses = F.transform(assessed, lambda m: m["other"]["content"]["exploitation"])
    return F.array_distinct(F.filter(statuses, lambda s: s.isNotNull()))


def vendor_exploitation(feed: DataFrame, year: int = 2024) -> DataFrame:
    """Records per vendor and exploitation status; a status of null means not assessed.

    A record counts once for each of its statuses with each of its vendors.
    """
    vendors = F.array_distinct(F.filter(F.transform(cna("affected"), lambda a: a["vendor"]), lambda v: v.isNotNull()))
    latest = latest_records(feed, [vendors.alias("vendors"), exploitation_statuses().alias("statuses")], year, THREAT_RECORD)
    pairs = latest.select(F.explode("vendors").alias("vendor"), "statuses").select(
        "vendor", F.explode_outer("statuses").alias("exploitation")
    )
    return pairs.groupBy("vendor", "exploitation").agg(F.count(F.lit(1)).alias("cve_count"))


def weakness_ranking(feed: DataFrame, year: int = 2024) -> DataFrame:
    """Records and mean score per weakness type, most frequent first.

    A record counts once for each of its weaknesses; those without any share
    the row with a null cwe_id.
    """
    lists = F.filter(F.transform(cna("problemTypes"), lambda p: p["descriptions"]), lambda d: d.isNotNull())
    named = F.filter(F.transform(F.flatten(lists), lambda d: d["cweId"]), lambda c: c.isNotNull())
    score, _ = first_metric_score(cna("metrics"))
    latest = latest_records(feed, [F.array_distinct(named).alias("weaknesses"), score.alias("score")], year, THREAT_RECORD)
    each = latest.select(F.explode_outer("weaknesses").alias("cwe_id"), "score")
    ranked = each.groupBy("cwe_id").agg(F.count(F.lit(1)).alias("cve_count"), F.avg("score").alias("avg_cvss_score"))
    return ranked.orderBy(F.desc("cve_count"), F.asc_nulls_first("cwe_id"))


def severity_cube(feed: DataFrame) -> DataFrame:
    """Records of all years by year, authority and severity, with every subtotal.

    `by_year`, `by_authority` and `by_severity` tell which dimensions a row is
    split by.  In those a null is a value of its own (an undated record, say);
    in the others it stands for all values.  The records are counted once at
    the finest level, and only these counts are added up for the others.
    """
    _, severity = first_metric_score(cna("metrics"))
    dimensions = {
        "year": utc_year(F.col("date_published")).cast("int"),
        "assigner_org_id": metadata("assignerOrgId"),
        "cvss_severity": severity,
    }
    latest = latest_records(feed, [value.alias(name) for name, value in dimensions.items()], year=None)
    finest = latest.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("records"))
    flags = {"by_year": "year", "by_authority": "assigner_org_id", "by_severity": "cvss_severity"}
    return (
        finest.cube(*dimensions)
        .agg(F.sum("records").alias("cve_count"), *[(F.grouping(name) == 0).alias(flag) for flag, name in flags.items()])
        .select(*dimensions, *flags, "cve_count")
    )


# DuckDB statements of the same results, over a `cve_feed` view.
_LATEST = """
, latest AS (
  SELECT * FROM core WHERE cve_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY date_updated DESC NULLS LAST, json_data DESC) = 1
)
"""

ATTACK_PROFILE_SQL = SILVER_TABLES_SQL + _LATEST + """
, vectors AS (
  SELECT coalesce(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.vectorString'),
                  json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.vectorString')) AS v
  FROM latest
)
SELECT CASE WHEN regexp_matches(v, '(?:^|/)AV:') THEN regexp_extract(v, '(?:^|/)AV:([^/]*)', 1) END AS attack_vector,
       CASE WHEN regexp_matches(v, '(?:^|/)PR:') THEN regexp_extract(v, '(?:^|/)PR:([^/]*)', 1) END AS privileges_required,
       CASE WHEN regexp_matches(v, '(?:^|/)UI:') THEN regexp_extract(v, '(?:^|/)UI:([^/]*)', 1) END AS user_interaction,
       count(*) AS cve_count
FROM vectors GROUP BY 1, 2, 3
"""

VENDOR_EXPLOITATION_SQL = SILVER_TABLES_SQL + _LATEST + """
, vendors AS (
  SELECT DISTINCT cve_id, json_extract_string(e, '$.vendor') AS vendor
  FROM latest, unnest(json_extract(doc, '$.containers.cna.affected[*]')) AS t(e)
), statuses AS (
  SELECT DISTINCT cve_id, json_extract_string(m, '$.other.content.exploitation') AS exploitation
  FROM latest, unnest(json_extract(doc, '$.containers.adp[*].metrics[*]')) AS t(m)
  WHERE json_extract_string(m, '$.other.type') = 'ssvc'
)
SELECT vendor, exploitation, count(*) AS cve_count
FROM vendors LEFT JOIN (SELECT * FROM statuses WHERE exploitation IS NOT NULL) USING (cve_id)
WHERE vendor IS NOT NULL GROUP BY vendor, exploitation
"""

WEAKNESS_RANKING_SQL = SILVER_TABLES_SQL + _LATEST + """
, weaknesses AS (
  SELECT DISTINCT cve_id, json_extract_string(d, '$.cweId') AS cwe_id
  FROM latest, unnest(json_extract(doc, '$.containers.cna.problemTypes[*].descriptions[*]')) AS t(d)
)
SELECT cwe_id, count(*) AS cve_count, avg(cvss_base_score) AS avg_cvss_score
FROM latest LEFT JOIN (SELECT * FROM weaknesses WHERE cwe_id IS NOT NULL) USING (cve_id)
GROUP BY cwe_id ORDER BY cve_count DESC, cwe_id NULLS FIRST
"""

SEVERITY_CUBE_SQL = layers_sql(all_years=True) + _LATEST + """
, dimensions AS (
  SELECT CAST(year(date_published) AS INTEGER) AS year,
         json_extract_string(doc, '$.cveMetadata.assignerOrgId') AS assigner_org_id, cvss_severity
  FROM latest
)
SELECT year, assigner_org_id, cvss_severity, grouping(year) = 0 AS by_year,
       grouping(assigner_org_id) = 0 AS by_authority, grouping(cvss_severity) = 0 AS by_severity, count(*) AS cve_count
FROM dimensions GROUP BY CUBE (year, assigner_org_id, cvss_severity) HAVING count(*) > 0
"""
