"""Each job against an independent DuckDB statement of the same result.

Spark parses documents with its JSON reader and the declared schema; DuckDB
reads the same raw strings with its own JSON functions, so a parsing or
flattening bug cannot cancel out.  Runs on the sf0.01 tables and on the
`odd` tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, duck, duck_rows, sort_key, spark_rows
from vulnspark.operators import analytics, bronze, history, profile, quality, silver, threats, vendors, versions
from vulnspark.plans import jobs
from vulnspark.streaming import alerts, bursts

# (job, DuckDB statement, whether row order is part of the result)
CASES = {
    "ingest_audit": (jobs.ingest_audit, bronze.INGEST_AUDIT_SQL, False),
    "feed_quarantine": (jobs.feed_quarantine, bronze.FEED_QUARANTINE_SQL, False),
    "parse_declared_schema": (jobs.parse_declared_schema, bronze.PARSE_DECLARED_SCHEMA_SQL, False),
    "date_parse_audit": (jobs.date_parse_audit, bronze.DATE_PARSE_AUDIT_SQL, False),
    "check_min_rows": (jobs.check_min_rows, quality.CHECK_MIN_ROWS_SQL, False),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL, False),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL, False),
    "silver_core": (jobs.silver_core, silver.CORE_ROWS_SQL, False),
    "cvss_best_metric": (jobs.cvss_best_metric, silver.BEST_METRIC_SQL, False),
    "core_dedup_latest": (jobs.core_dedup_latest, silver.CORE_DEDUP_LATEST_SQL, False),
    "score_gap_reasons": (jobs.score_gap_reasons, silver.SCORE_GAP_REASONS_SQL, False),
    "description_language_mix": (jobs.description_language_mix, silver.DESCRIPTION_LANGUAGE_MIX_SQL, False),
    "yearly_counts": (jobs.yearly_counts, analytics.YEARLY_COUNTS_SQL, True),
    "publication_latency": (jobs.publication_latency, analytics.PUBLICATION_LATENCY_SQL, False),
    "latency_by_severity": (jobs.latency_by_severity, analytics.LATENCY_BY_SEVERITY_SQL, False),
    "monthly_counts": (jobs.monthly_counts, analytics.MONTHLY_COUNTS_SQL, True),
    "severity_counts": (jobs.severity_counts, analytics.SEVERITY_COUNTS_SQL, True),
    "risk_distribution": (jobs.risk_distribution, analytics.RISK_DISTRIBUTION_SQL, True),
    "state_distribution": (jobs.state_distribution, analytics.STATE_DISTRIBUTION_SQL, True),
    "top_vendors": (jobs.top_vendors, analytics.TOP_VENDORS_SQL, True),
    "vendor_profile": (jobs.vendor_profile, analytics.VENDOR_PROFILE_SQL, True),
    "vendor_concentration": (jobs.vendor_concentration, analytics.VENDOR_CONCENTRATION_SQL, True),
    "monthly_trends": (jobs.monthly_trends, analytics.MONTHLY_TRENDS_SQL, True),
    "seasonal_patterns": (jobs.seasonal_patterns, analytics.SEASONAL_PATTERNS_SQL, True),
    "products_by_severity": (jobs.products_by_severity, analytics.PRODUCTS_BY_SEVERITY_SQL, False),
    "top_products": (jobs.top_products, analytics.TOP_PRODUCTS_SQL, True),
    "top_critical_products": (jobs.top_critical_products, analytics.TOP_CRITICAL_PRODUCTS_SQL, True),
    "score_bands": (jobs.score_bands, analytics.SCORE_BANDS_SQL, False),
    "severity_score_mismatch": (jobs.severity_score_mismatch, analytics.SEVERITY_SCORE_MISMATCH_SQL, False),
    "monthly_severity_mix": (jobs.monthly_severity_mix, analytics.MONTHLY_SEVERITY_MIX_SQL, True),
    "cvss_coverage": (jobs.cvss_coverage, analytics.CVSS_COVERAGE_SQL, False),
    "vendor_severity_breakdown": (jobs.vendor_severity_breakdown, vendors.VENDOR_SEVERITY_BREAKDOWN_SQL, False),
    "vendor_monthly_counts": (jobs.vendor_monthly_counts, vendors.VENDOR_MONTHLY_COUNTS_SQL, False),
    "vendor_avg_score": (jobs.vendor_avg_score, vendors.VENDOR_AVG_SCORE_SQL, False),
    "vendor_first_last_seen": (jobs.vendor_first_last_seen, vendors.VENDOR_FIRST_LAST_SEEN_SQL, False),
    "cve_vendor_fanout": (jobs.cve_vendor_fanout, vendors.CVE_VENDOR_FANOUT_SQL, True),
    "duplicate_affected_entries": (jobs.duplicate_affected_entries, vendors.DUPLICATE_AFFECTED_ENTRIES_SQL, False),
    "core_profile": (jobs.core_profile, profile.CORE_PROFILE_SQL, False),
    "explode_fanout": (jobs.explode_fanout, profile.EXPLODE_FANOUT_SQL, False),
    "silver_summary": (jobs.silver_normalize, profile.SILVER_SUMMARY_SQL, False),
    "layer_counts": (jobs.layer_counts, profile.LAYER_COUNTS_SQL, False),
    "bronze_preview": (jobs.bronze_preview, profile.BRONZE_PREVIEW_SQL, True),
    "core_preview": (jobs.core_preview, profile.CORE_PREVIEW_SQL, True),
    "affected_preview": (jobs.affected_preview, profile.AFFECTED_PREVIEW_SQL, True),
    "assigner_volume": (jobs.assigner_volume, profile.ASSIGNER_VOLUME_SQL, False),
    "record_version_history": (jobs.record_version_history, versions.RECORD_VERSION_HISTORY_SQL, False),
    "delta_quarantine": (jobs.delta_quarantine, versions.DELTA_QUARANTINE_SQL, False),
    "delta_dedup_stream": (jobs.delta_dedup_stream, versions.DELTA_DEDUP_SQL, False),
    "delta_hourly_volume": (jobs.delta_hourly_volume, versions.DELTA_HOURLY_VOLUME_SQL, False),
    "core_upsert_deltas": (jobs.core_upsert_deltas, versions.CORE_UPSERT_DELTAS_SQL, False),
    "cvss_version_mix": (jobs.cvss_version_mix, silver.CVSS_VERSION_MIX_SQL, False),
    "assigner_latency": (jobs.assigner_latency, profile.ASSIGNER_LATENCY_SQL, False),
    "delta_lag_by_hour": (jobs.delta_lag_by_hour, versions.DELTA_LAG_BY_HOUR_SQL, False),
    "vendor_name_variants": (jobs.vendor_name_variants, vendors.VENDOR_NAME_VARIANTS_SQL, False),
    "version_ranges_per_product": (jobs.version_ranges_per_product, silver.VERSION_RANGES_PER_PRODUCT_SQL, False),
    "attack_profile": (jobs.attack_profile, threats.ATTACK_PROFILE_SQL, False),
    "vendor_exploitation": (jobs.vendor_exploitation, threats.VENDOR_EXPLOITATION_SQL, False),
    "weakness_ranking": (jobs.weakness_ranking, threats.WEAKNESS_RANKING_SQL, True),
    "severity_cube": (jobs.severity_cube, threats.SEVERITY_CUBE_SQL, False),
    "vendor_shared_cves": (jobs.vendor_shared_cves, vendors.VENDOR_SHARED_CVES_SQL, False),
    "core_history": (jobs.core_history, history.CORE_HISTORY_SQL, False),
    "unscored_backlog": (jobs.unscored_backlog, history.UNSCORED_BACKLOG_SQL, False),
    "critical_alerts": (jobs.critical_alerts, alerts.CRITICAL_ALERTS_SQL, False),
    "delivery_bursts": (jobs.delivery_bursts, bursts.DELIVERY_BURSTS_SQL, False),
    "top_vendors_current": (jobs.top_vendors_current, versions.TOP_VENDORS_CURRENT_SQL, True),
}

AFFECTED_COLUMNS = ("cve_id", "vendor", "product", "versions")


def _folders():
    root = data_root()
    return [os.path.join(root, name) for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, name))]


def _compare(spark_df, con, sql, ordered):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job, sql, ordered = CASES[name]
    _compare(job(spark, folder), duck(folder), sql, ordered)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.silver_affected_products, silver.AFFECTED_ROWS_SQL), (jobs.affected_upsert_deltas, versions.AFFECTED_UPSERT_DELTAS_SQL)],
)
def test_affected_rows_match_duckdb(spark, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    _compare(job(spark, folder).select(*AFFECTED_COLUMNS), duck(folder), sql, False)
