"""Gold analyses over the silver tables.

Every analysis is a DataFrame -> DataFrame function over `core` and/or
`affected`.  Shares of a total join the grouped rows to a one-row global
aggregate (a broadcast of exactly one row) instead of an unpartitioned
window, so no step ever gathers rows into one task.  Distinct counts per
vendor plan as a partial aggregate on (vendor, cve_id) before the shuffle on
vendor, which spreads a hot vendor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.cvss import expected_severity, risk_rank, score_band
from vulnspark.functions.dates import SEASON_ORDER, in_utc_year, month_label, season_label, utc_days_between, utc_month, utc_year
from vulnspark.functions.numbers import half_up_mean, half_up_ratio, percentage, thousandths
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL, YEAR_END_SQL, YEAR_START_SQL, mean_sql, pct_sql


def _share_of_total(grouped: DataFrame, count_col: str, out: str = "percentage") -> DataFrame:
    total = grouped.agg(F.sum(count_col).alias("__total"))
    joined = grouped.crossJoin(F.broadcast(total))
    return joined.withColumn(out, percentage(F.col(count_col), F.col("__total"))).drop("__total")


def _top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The n first rows in a total order: a per-partition top-n, then a merge."""
    return df.orderBy(*order).limit(n)


def yearly_counts(core: DataFrame) -> DataFrame:
    dated = core.where(F.col("date_published").isNotNull())
    counts = dated.groupBy(utc_year(F.col("date_published")).alias("year")).agg(F.count(F.lit(1)).alias("cve_count"))
    return counts.orderBy("year")


def latency_population(core: DataFrame) -> DataFrame:
    """Rows with both dates, published not before reserved, with `days` between them."""
    both = core.where(
        F.col("date_published").isNotNull()
        & F.col("date_reserved").isNotNull()
        & (F.col("date_published") >= F.col("date_reserved"))
    )
    return both.withColumn("days", utc_days_between(F.col("date_published"), F.col("date_reserved")))


def _latency_summary(days: Column) -> list[Column]:
    return [
        half_up_ratio_of_sum(days),
        F.min(days).cast("int"),
        F.max(days).cast("int"),
        F.count(F.lit(1)),
    ]


def half_up_ratio_of_sum(values: Column, places: int = 2) -> Column:
    """Mean of integer values, rounded half-up."""
    return half_up_ratio(F.sum(values), F.count(values), places)


def publication_latency(core: DataFrame) -> DataFrame:
    days = F.col("days")
    avg, low, high, n = _latency_summary(days)
    return latency_population(core).agg(
        avg.alias("avg_days_to_publish"),
        low.alias("min_days"),
        high.alias("max_days"),
        n.alias("records_with_both_dates"),
    )


def latency_by_severity(core: DataFrame) -> DataFrame:
    days = F.col("days")
    avg, low, high, n = _latency_summary(days)
    return latency_population(core).groupBy("cvss_severity").agg(
        avg.alias("avg_days"), low.alias("min_days"), high.alias("max_days"), n.alias("records")
    )


def monthly_counts(core: DataFrame) -> DataFrame:
    dated = core.where(F.col("date_published").isNotNull())
    counts = dated.groupBy(utc_month(F.col("date_published")).alias("m")).agg(F.count(F.lit(1)).alias("cve_count"))
    return counts.orderBy("m").select(month_label(F.col("m")).alias("month"), "cve_count")


def severity_counts(core: DataFrame) -> DataFrame:
    labelled = core.where(F.col("cvss_severity").isNotNull())
    return labelled.groupBy("cvss_severity").count().orderBy(F.desc("count"), "cvss_severity")


def risk_distribution(core: DataFrame) -> DataFrame:
    labelled = core.where(F.col("cvss_severity").isNotNull())
    counts = labelled.groupBy(F.col("cvss_severity").alias("risk_category")).agg(F.count(F.lit(1)).alias("cve_count"))
    shares = _share_of_total(counts, "cve_count")
    return shares.orderBy(risk_rank(F.col("risk_category")), "risk_category")


def state_distribution(core: DataFrame) -> DataFrame:
    counts = core.groupBy("state").agg(F.count(F.lit(1)).alias("count"))
    return _share_of_total(counts, "count").orderBy(F.desc("count"), F.asc_nulls_first("state"))


def vendor_counts(affected: DataFrame) -> DataFrame:
    """Per non-null vendor: distinct CVEs and affected rows."""
    named = affected.where(F.col("vendor").isNotNull())
    return named.groupBy("vendor").agg(
        F.count_distinct("cve_id").alias("vulnerability_count"), F.count(F.lit(1)).alias("affected_products_count")
    )


def top_vendors(affected: DataFrame, n: int = 25) -> DataFrame:
    return _top(vendor_counts(affected), n, F.desc("vulnerability_count"), F.asc("vendor"))


def vendor_profile(affected: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_vendors(affected, n)
    return ranked.select(
        "vendor",
        F.col("vulnerability_count").alias("cve_count"),
        F.col("affected_products_count").alias("product_count"),
    )


def vendor_concentration(affected: DataFrame, tiers: tuple[int, ...] = (10, 25)) -> DataFrame:
    """Summed per-vendor distinct CVE counts of the top tiers and of all vendors.

    One vendor aggregate feeds both the top-k (only max(tiers) rows survive
    it) and the all-vendor total; the tiers are sums over the ranked top rows.
    """
    per_vendor = vendor_counts(affected).select("vendor", F.col("vulnerability_count").alias("c"))
    top = _top(per_vendor, max(tiers), F.desc("c"), F.asc("vendor"))
    # The window only ranks the max(tiers) rows that survive the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("c"), F.asc("vendor"))))
    tier_sums = ranked.agg(*[F.sum(F.when(F.col("rank") <= t, F.col("c"))).alias(f"t{t}") for t in tiers])
    total = per_vendor.agg(F.sum("c").alias("all"))
    both = tier_sums.crossJoin(F.broadcast(total))
    rows = [
        F.struct(F.lit(f"Top {t} vendors").alias("segment"), F.col(f"t{t}").alias("cves"), percentage(F.col(f"t{t}"), F.col("all")).alias("percentage"))
        for t in tiers
    ]
    rows.append(F.struct(F.lit("All vendors").alias("segment"), F.col("all").alias("cves"), F.lit(100.0).alias("percentage")))
    return both.select(F.inline(F.array(*rows)))


def monthly_trends(core: DataFrame, year: int = 2024) -> DataFrame:
    scored = core.where(in_utc_year(F.col("date_published"), year) & F.col("cvss_base_score").isNotNull())
    grouped = scored.groupBy(utc_month(F.col("date_published")).alias("m")).agg(
        F.count(F.lit(1)).alias("cve_count"), F.sum(thousandths(F.col("cvss_base_score"))).alias("s")
    )
    return grouped.orderBy("m").select(
        month_label(F.col("m")).alias("month"), "cve_count", half_up_mean(F.col("s"), F.col("cve_count")).alias("avg_cvss_score")
    )


def seasonal_patterns(core: DataFrame) -> DataFrame:
    scored = core.where(F.col("cvss_base_score").isNotNull())
    season = season_label(utc_month(F.col("date_published")))
    grouped = scored.groupBy(season.alias("season")).agg(
        F.count(F.lit(1)).alias("cve_count"), F.sum(thousandths(F.col("cvss_base_score"))).alias("s")
    )
    order = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col("season"))
    return grouped.orderBy(order).select(
        "season", "cve_count", half_up_mean(F.col("s"), F.col("cve_count")).alias("avg_severity")
    )


def products_by_severity(core: DataFrame, affected: DataFrame, severity: str = "CRITICAL") -> DataFrame:
    hit = core.where(F.col("cvss_severity") == severity).select("cve_id", "cvss_severity")
    return hit.join(affected.select("cve_id", "vendor", "product"), "cve_id", "inner").select(
        "cve_id", "cvss_severity", "vendor", "product"
    )


def top_products(affected: DataFrame, n: int = 25) -> DataFrame:
    named = affected.where(F.col("product").isNotNull())
    counts = named.groupBy("vendor", "product").agg(F.count_distinct("cve_id").alias("vulnerability_count"))
    return _top(counts, n, F.desc("vulnerability_count"), F.asc_nulls_first("vendor"), F.asc("product"))


def top_critical_products(core: DataFrame, affected: DataFrame, severity: str = "CRITICAL", n: int = 10) -> DataFrame:
    hit = core.where(F.col("cvss_severity") == severity).select("cve_id")
    named = affected.where(F.col("product").isNotNull()).select("cve_id", "vendor", "product")
    counts = named.join(hit, "cve_id", "left_semi").groupBy("vendor", "product").agg(
        F.count_distinct("cve_id").alias("cve_count")
    )
    return _top(counts, n, F.desc("cve_count"), F.asc_nulls_first("vendor"), F.asc("product"))


def score_bands(core: DataFrame) -> DataFrame:
    return core.select(
        "cve_id", "cvss_base_score", "cvss_severity", score_band(F.col("cvss_base_score")).alias("cvss_band")
    )


def severity_score_mismatch(core: DataFrame) -> DataFrame:
    both = core.where(F.col("cvss_base_score").isNotNull() & F.col("cvss_severity").isNotNull())
    expected = both.withColumn("expected_severity", expected_severity(F.col("cvss_base_score")))
    return expected.where(~F.col("cvss_severity").eqNullSafe(F.col("expected_severity"))).select(
        "cve_id", "cvss_base_score", "cvss_severity", "expected_severity"
    )


def monthly_severity_mix(core: DataFrame) -> DataFrame:
    population = core.where(F.col("date_published").isNotNull() & F.col("cvss_severity").isNotNull())
    counts = population.groupBy(
        utc_month(F.col("date_published")).alias("month"), F.col("cvss_severity")
    ).agg(F.count(F.lit(1)).alias("cve_count"))
    # At most 12 x (number of labels) rows: the per-month total is joined back.
    month_totals = counts.groupBy("month").agg(F.sum("cve_count").alias("__month_total"))
    joined = counts.join(month_totals, "month")
    return joined.select(
        F.col("month").cast("int").alias("month"),
        "cvss_severity",
        "cve_count",
        percentage(F.col("cve_count"), F.col("__month_total")).alias("percentage"),
    ).orderBy("month", "cvss_severity")


def cvss_coverage(core: DataFrame) -> DataFrame:
    counts = core.agg(
        F.count(F.lit(1)).alias("total_records"), F.count("cvss_base_score").alias("records_with_cvss")
    )
    return counts.withColumn("percentage", percentage(F.col("records_with_cvss"), F.col("total_records")))


def tagged_results(results: dict[str, DataFrame]) -> DataFrame:
    """Several small result sets as one table: analysis name and each row as JSON."""
    parts = [
        df.select(F.lit(name).alias("analysis"), F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("result"))
        for name, df in results.items()
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


# DuckDB statements of the analyses, over the layers of SILVER_TABLES_SQL.
_LATENCY_POPULATION = """
, pop AS (
  SELECT cvss_severity,
         CAST(date_diff('day', CAST(date_reserved AS DATE), CAST(date_published AS DATE)) AS BIGINT) AS days
  FROM core
  WHERE date_published IS NOT NULL AND date_reserved IS NOT NULL AND date_published >= date_reserved
)
"""

_RISK_RANK = "CASE {c} WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 ELSE 0 END"

YEARLY_COUNTS_SQL = SILVER_TABLES_SQL + """
SELECT CAST(year(date_published) AS INTEGER) AS year, count(*) AS cve_count
FROM core WHERE date_published IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PUBLICATION_LATENCY_SQL = SILVER_TABLES_SQL + _LATENCY_POPULATION + f"""
SELECT {mean_sql('sum(days)', 'count(*)')} AS avg_days_to_publish,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       count(*) AS records_with_both_dates
FROM pop
"""

LATENCY_BY_SEVERITY_SQL = SILVER_TABLES_SQL + _LATENCY_POPULATION + f"""
SELECT cvss_severity, {mean_sql('sum(days)', 'count(*)')} AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days, count(*) AS records
FROM pop GROUP BY cvss_severity
"""

MONTHLY_COUNTS_SQL = SILVER_TABLES_SQL + """
SELECT strftime(date_published, '%b') AS month, count(*) AS cve_count
FROM core WHERE date_published IS NOT NULL
GROUP BY month(date_published), strftime(date_published, '%b') ORDER BY month(date_published)
"""

SEVERITY_COUNTS_SQL = SILVER_TABLES_SQL + """
SELECT cvss_severity, count(*) AS count FROM core WHERE cvss_severity IS NOT NULL
GROUP BY cvss_severity ORDER BY count DESC, cvss_severity
"""

RISK_DISTRIBUTION_SQL = SILVER_TABLES_SQL + f"""
, counts AS (SELECT cvss_severity AS risk_category, count(*) AS cve_count FROM core
             WHERE cvss_severity IS NOT NULL GROUP BY 1),
total AS (SELECT sum(cve_count) AS n FROM counts)
SELECT risk_category, cve_count, {pct_sql('cve_count', 'n')} AS percentage
FROM counts, total ORDER BY {_RISK_RANK.format(c='risk_category')}, risk_category
"""

STATE_DISTRIBUTION_SQL = SILVER_TABLES_SQL + f"""
, counts AS (SELECT state, count(*) AS count FROM core GROUP BY state),
total AS (SELECT sum(count) AS n FROM counts)
SELECT state, count, {pct_sql('count', 'n')} AS percentage FROM counts, total
ORDER BY count DESC, state NULLS FIRST
"""

TOP_VENDORS_SQL = SILVER_TABLES_SQL + """
SELECT vendor, count(DISTINCT cve_id) AS vulnerability_count, count(*) AS affected_products_count
FROM affected WHERE vendor IS NOT NULL GROUP BY vendor
ORDER BY vulnerability_count DESC, vendor LIMIT 25
"""

VENDOR_PROFILE_SQL = SILVER_TABLES_SQL + """
SELECT vendor, count(DISTINCT cve_id) AS cve_count, count(*) AS product_count
FROM affected WHERE vendor IS NOT NULL GROUP BY vendor
ORDER BY cve_count DESC, vendor LIMIT 10
"""

VENDOR_CONCENTRATION_SQL = SILVER_TABLES_SQL + f"""
, v AS (SELECT vendor, count(DISTINCT cve_id) AS c FROM affected WHERE vendor IS NOT NULL GROUP BY vendor),
r AS (SELECT c, row_number() OVER (ORDER BY c DESC, vendor) AS rk FROM v),
t AS (SELECT sum(c) FILTER (WHERE rk <= 10) AS t10, sum(c) FILTER (WHERE rk <= 25) AS t25, sum(c) AS total FROM r)
SELECT 'Top 10 vendors' AS segment, CAST(t10 AS BIGINT) AS cves, {pct_sql('t10', 'total')} AS percentage FROM t
UNION ALL SELECT 'Top 25 vendors', CAST(t25 AS BIGINT), {pct_sql('t25', 'total')} FROM t
UNION ALL SELECT 'All vendors', CAST(total AS BIGINT), 100.0 FROM t
"""

MONTHLY_TRENDS_SQL = SILVER_TABLES_SQL + f"""
SELECT strftime(date_published, '%b') AS month, count(*) AS cve_count,
       {mean_sql('sum(CAST(round(cvss_base_score * 1000) AS BIGINT))', 'count(*)', 1000)} AS avg_cvss_score
FROM core
WHERE date_published >= {YEAR_START_SQL} AND date_published < {YEAR_END_SQL}
  AND cvss_base_score IS NOT NULL
GROUP BY month(date_published), strftime(date_published, '%b') ORDER BY month(date_published)
"""

SEASONAL_PATTERNS_SQL = SILVER_TABLES_SQL + f"""
, s AS (
  SELECT CASE WHEN month(date_published) IN (12, 1, 2) THEN 'Winter'
              WHEN month(date_published) IN (3, 4, 5) THEN 'Spring'
              WHEN month(date_published) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
         cvss_base_score
  FROM core WHERE cvss_base_score IS NOT NULL
)
SELECT season, count(*) AS cve_count,
       {mean_sql('sum(CAST(round(cvss_base_score * 1000) AS BIGINT))', 'count(*)', 1000)} AS avg_severity
FROM s GROUP BY season
ORDER BY CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END
"""

PRODUCTS_BY_SEVERITY_SQL = SILVER_TABLES_SQL + """
SELECT c.cve_id, c.cvss_severity, a.vendor, a.product
FROM core c JOIN affected a ON a.cve_id = c.cve_id WHERE c.cvss_severity = 'CRITICAL'
"""

TOP_PRODUCTS_SQL = SILVER_TABLES_SQL + """
SELECT vendor, product, count(DISTINCT cve_id) AS vulnerability_count
FROM affected WHERE product IS NOT NULL GROUP BY vendor, product
ORDER BY vulnerability_count DESC, vendor NULLS FIRST, product LIMIT 25
"""

TOP_CRITICAL_PRODUCTS_SQL = SILVER_TABLES_SQL + """
SELECT a.vendor, a.product, count(DISTINCT a.cve_id) AS cve_count
FROM affected a JOIN core c ON a.cve_id = c.cve_id
WHERE c.cvss_severity = 'CRITICAL' AND a.product IS NOT NULL
GROUP BY a.vendor, a.product
ORDER BY cve_count DESC, a.vendor NULLS FIRST, a.product LIMIT 10
"""

_BAND = """CASE WHEN {s} >= 9.0 AND {s} <= 10.0 THEN 'CRITICAL' WHEN {s} >= 7.0 AND {s} < 9.0 THEN 'HIGH'
     WHEN {s} >= 4.0 AND {s} < 7.0 THEN 'MEDIUM' WHEN {s} >= 0.1 AND {s} < 4.0 THEN 'LOW' END"""

SCORE_BANDS_SQL = SILVER_TABLES_SQL + f"""
SELECT cve_id, cvss_base_score, cvss_severity, {_BAND.format(s='cvss_base_score')} AS cvss_band FROM core
"""

SEVERITY_SCORE_MISMATCH_SQL = SILVER_TABLES_SQL + f"""
, e AS (
  SELECT cve_id, cvss_base_score, cvss_severity,
         CASE WHEN cvss_base_score = 0.0 THEN 'NONE' ELSE {_BAND.format(s='cvss_base_score')} END AS expected_severity
  FROM core WHERE cvss_base_score IS NOT NULL AND cvss_severity IS NOT NULL
)
SELECT * FROM e WHERE cvss_severity IS DISTINCT FROM expected_severity
"""

MONTHLY_SEVERITY_MIX_SQL = SILVER_TABLES_SQL + f"""
, counts AS (
  SELECT CAST(month(date_published) AS INTEGER) AS month, cvss_severity, count(*) AS cve_count
  FROM core WHERE date_published IS NOT NULL AND cvss_severity IS NOT NULL GROUP BY 1, 2
)
SELECT month, cvss_severity, cve_count,
       {pct_sql('cve_count', 'sum(cve_count) OVER (PARTITION BY month)')} AS percentage
FROM counts ORDER BY month, cvss_severity
"""

CVSS_COVERAGE_SQL = SILVER_TABLES_SQL + f"""
SELECT count(*) AS total_records, count(cvss_base_score) AS records_with_cvss,
       {pct_sql('count(cvss_base_score)', 'count(*)')} AS percentage
FROM core
"""
