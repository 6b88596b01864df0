"""Runnable jobs: each takes (spark, folder) and returns a DataFrame.

`folder` holds the source tables as parquet: `cve_feed.parquet` (raw
export), `cve_deltas.parquet` (change feed) and `cna_registry.parquet`.
Jobs that write do so under a fresh folder inside the cluster's shared
checkpoint folder (`spark.checkpoint.dir`).

Jobs over the silver tables build them from the raw export in the same
plan, parsing each document once per plan; a production run would point
the same analysis functions at the stored tables that `run_all_layers`
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.operators import (
    analytics,
    approx,
    bronze,
    exposure,
    history,
    profile,
    quality,
    silver,
    threats,
    vendors,
    versions,
)
from vulnspark.plans import pipeline
from vulnspark.sources import feed as feed_io
from vulnspark.sources import tables
from vulnspark.sources.workspace import ensure_checkpoint_dir, fresh_location, remove_own_folder
from vulnspark.streaming import alerts
from vulnspark.streaming import bronze as bronze_stream
from vulnspark.streaming import bursts as burst_stream
from vulnspark.streaming import deltas as delta_stream
from vulnspark.streaming.common import stream_source

FEED = "cve_feed"
DELTAS = "cve_deltas"
REGISTRY = "cna_registry"

YEAR = 2024
MINIMUM = quality.DEFAULT_MINIMUM


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.feed_scan(spark, table_path(folder, FEED))


def read_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, DELTAS))


def _bronze(spark: SparkSession, folder: str, keep_doc: bool = True) -> DataFrame:
    return bronze.bronze_from_parsed(bronze.parse_feed(read_feed(spark, folder)), YEAR, keep_doc=keep_doc)


def _silver(spark: SparkSession, folder: str, shared: bool = False) -> tuple[DataFrame, DataFrame]:
    """core and affected from the raw export; `shared` parses once for plans that read both."""
    if shared:
        ensure_checkpoint_dir(spark)
    return silver.core_and_affected_from_feed(read_feed(spark, folder), YEAR, materialize=shared)


def _core(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)[0]


def _affected(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)[1]


# Raw feed, bronze and the load gate.


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.ingest_audit(read_feed(spark, folder), YEAR)


def check_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_min_rows(_bronze(spark, folder, keep_doc=False), MINIMUM)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_bronze(spark, folder, keep_doc=False))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_bronze(spark, folder, keep_doc=False))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Gate and write bronze; returns the stored table (raises GateError on a failed gate)."""
    target = fresh_location(spark, "bronze")
    pipeline.bronze_ingest(read_feed(spark, folder), target, YEAR, MINIMUM)
    return tables.path_scan(spark, target)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows bronze drops, with their reason, and return the stored table."""
    target = fresh_location(spark, "feed_quarantine")
    tables.path_sink(bronze.feed_quarantine(read_feed(spark, folder), YEAR), target)
    return tables.path_scan(spark, target)


def parse_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.parse_declared_schema(read_feed(spark, folder))


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.date_parse_audit(read_feed(spark, folder))


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.bronze_preview(_bronze(spark, folder))


def stage_json_text(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as staged lines; the staging folder is removed once they are loaded."""
    ensure_checkpoint_dir(spark)
    staging = fresh_location(spark, "staging")
    lines = feed_io.stage_json_text(read_feed(spark, folder), staging).checkpoint()
    remove_own_folder(spark, staging)
    return lines


def json_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.stage_and_scan(read_feed(spark, folder))


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "bronze_stream")
    source, glob = stream_source(spark, table_path(folder, FEED))
    return bronze_stream.bronze_stream_ingest(spark, source, f"{work}/bronze", f"{work}/checkpoint", YEAR, glob=glob)


# Silver.


def silver_core(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the core table to `target`, replacing an earlier one, and return it."""
    target = target or fresh_location(spark, "core")
    tables.path_sink(_core(spark, folder), target)
    return tables.path_scan(spark, target)


def silver_affected_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the affected_products table to `target`, replacing an earlier one, and return it."""
    target = target or fresh_location(spark, "affected_products")
    tables.path_sink(_affected(spark, folder), target)
    return tables.path_scan(spark, target)


def silver_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Write both silver tables from bronze rows (gate not applied); return the summary."""
    work = fresh_location(spark, "silver")
    paths = pipeline.LayerPaths(work)
    tables.path_sink(bronze.bronze_records(read_feed(spark, folder), YEAR), paths.bronze)
    return pipeline.silver_normalize(spark, paths.bronze, paths.core, paths.affected)


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.run_pipeline(spark, read_feed(spark, folder), fresh_location(spark, "layers"), YEAR, MINIMUM)


def bronze_register_table(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "register")
    target = f"{work}/bronze"
    pipeline.bronze_ingest(read_feed(spark, folder), target, YEAR, MINIMUM)
    return tables.table_from_path(
        spark,
        target,
        "cve_bronze.records",
        properties={"quality": "bronze", "source": FEED},
        schema_location=f"{work}/catalog",
    )


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "inventory")
    pipeline.run_pipeline(spark, read_feed(spark, folder), work, YEAR, MINIMUM)
    paths = pipeline.LayerPaths(work)
    database = "cve_layers"
    for name, path in (("bronze", paths.bronze), ("core", paths.core), ("affected_products", paths.affected)):
        tables.table_from_path(spark, path, f"{database}.{name}", schema_location=f"{work}/catalog")
    return tables.table_inventory(spark, database)


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-hoc SQL over the core layer through a temporary view."""
    return tables.sql_over_view(
        _core(spark, folder),
        "cve_core",
        "SELECT state, count(*) AS records, count(cvss_base_score) AS scored FROM cve_core GROUP BY state",
    )


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.expected_layer_counts(_bronze(spark, folder))


# Profiles of the silver tables.


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_core(spark, folder))


def core_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.core_profile(_core(spark, folder))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.severity_counts(_core(spark, folder))


def vendor_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_profile(_affected(spark, folder))


def explode_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return profile.explode_fanout(_affected(spark, folder))


def cvss_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cvss_coverage(_core(spark, folder))


def core_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.core_preview(_core(spark, folder))


def affected_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.affected_preview(_affected(spark, folder))


# Gold analyses.


def gold_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The nine gold result sets, each as JSON rows tagged with its analysis name.

    The documents are parsed once into a checkpointed projection that the
    nine analyses read, instead of each re-parsing the raw documents.
    """
    core, affected = _silver(spark, folder, shared=True)
    results = {
        "yearly_counts": analytics.yearly_counts(core),
        "publication_latency": analytics.publication_latency(core),
        "monthly_counts": analytics.monthly_counts(core),
        "risk_distribution": analytics.risk_distribution(core),
        "top_vendors": analytics.top_vendors(affected),
        "state_distribution": analytics.state_distribution(core),
        "vendor_concentration": analytics.vendor_concentration(affected),
        "monthly_trends": analytics.monthly_trends(core, YEAR),
        "seasonal_patterns": analytics.seasonal_patterns(core),
    }
    return analytics.tagged_results(results)


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yearly_counts(_core(spark, folder))


def publication_latency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publication_latency(_core(spark, folder))


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_counts(_core(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.risk_distribution(_core(spark, folder))


def top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_vendors(_affected(spark, folder))


def state_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_distribution(_core(spark, folder))


def vendor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_concentration(_affected(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_trends(_core(spark, folder), YEAR)


def seasonal_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seasonal_patterns(_core(spark, folder))


def products_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    core, affected = _silver(spark, folder, shared=True)
    return analytics.products_by_severity(core, affected)


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.score_bands(_core(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products(_affected(spark, folder))


def top_critical_products(spark: SparkSession, folder: str) -> DataFrame:
    core, affected = _silver(spark, folder, shared=True)
    return analytics.top_critical_products(core, affected)


def severity_score_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.severity_score_mismatch(_core(spark, folder))


def latency_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latency_by_severity(_core(spark, folder))


def monthly_severity_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_severity_mix(_core(spark, folder))


def cvss_best_metric(spark: SparkSession, folder: str) -> DataFrame:
    return silver.cvss_best_metric(_bronze(spark, folder))


def core_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return silver.core_dedup_latest(read_feed(spark, folder), YEAR)


def score_gap_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return silver.score_gap_reasons(_bronze(spark, folder))


def description_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    return silver.description_language_mix(_bronze(spark, folder))


def affected_version_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return silver.affected_version_ranges(_affected(spark, folder))


def assigner_volume(spark: SparkSession, folder: str) -> DataFrame:
    registry = spark.read.parquet(table_path(folder, REGISTRY))
    return profile.assigner_volume(_bronze(spark, folder), registry)


# Vendor analyses.


def vendor_severity_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_severity_breakdown(*_silver(spark, folder, shared=True))


def vendor_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_monthly_counts(*_silver(spark, folder, shared=True))


def vendor_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_avg_score(*_silver(spark, folder, shared=True))


def vendor_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_first_last_seen(*_silver(spark, folder, shared=True))


def cve_vendor_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.cve_vendor_fanout(*_silver(spark, folder, shared=True))


def duplicate_affected_entries(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.duplicate_affected_entries(_affected(spark, folder))


# Approximate aggregates.


def approx_distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_vendors(_affected(spark, folder))


def approx_vendor_cve_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_vendor_cve_counts(_affected(spark, folder))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.latency_quantiles(_core(spark, folder))


# Change feed.


def _store_after_deltas(spark: SparkSession, folder: str) -> delta_stream.VersionStore:
    work = fresh_location(spark, "versions")
    store = delta_stream.VersionStore(spark, f"{work}/store", YEAR)
    store.seed(read_feed(spark, folder))
    source, glob = stream_source(spark, table_path(folder, DELTAS))
    delta_stream.apply_change_feed(spark, store, source, f"{work}/checkpoint", glob=glob)
    return store


def core_upsert_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return _store_after_deltas(spark, folder).core()


def affected_upsert_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return _store_after_deltas(spark, folder).affected()


def top_vendors_current(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_vendors(_store_after_deltas(spark, folder).affected())


def record_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.record_version_history(read_feed(spark, folder), read_deltas(spark, folder))


def delta_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_location(spark, "delta_quarantine")
    tables.path_sink(versions.delta_quarantine(read_deltas(spark, folder)), target)
    return tables.path_scan(spark, target)


def delta_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "delta_dedup")
    source, glob = stream_source(spark, table_path(folder, DELTAS))
    return delta_stream.delta_dedup_stream(spark, source, f"{work}/deliveries", f"{work}/checkpoint", glob=glob)


def delta_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "delta_hourly")
    source, glob = stream_source(spark, table_path(folder, DELTAS))
    return delta_stream.delta_hourly_volume(spark, source, f"{work}/tables", f"{work}/checkpoint", glob=glob)


# Further reports.


def cvss_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    return silver.cvss_version_mix(_bronze(spark, folder))


def assigner_latency(spark: SparkSession, folder: str) -> DataFrame:
    registry = spark.read.parquet(table_path(folder, REGISTRY))
    return profile.assigner_latency(_bronze(spark, folder), registry)


def version_ranges_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return silver.version_ranges_per_product(_affected(spark, folder))


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_name_variants(_affected(spark, folder))


def assigner_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    registry = spark.read.parquet(table_path(folder, REGISTRY))
    return approx.assigner_latency_quantiles(_bronze(spark, folder), registry)


def delta_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return versions.delta_lag_by_hour(read_deltas(spark, folder))


def vendor_alias_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_alias_ranking(_affected(spark, folder))


# How records are attacked, and what they hit.


def attack_profile(spark: SparkSession, folder: str) -> DataFrame:
    return threats.attack_profile(read_feed(spark, folder), YEAR)


def vendor_exploitation(spark: SparkSession, folder: str) -> DataFrame:
    return threats.vendor_exploitation(read_feed(spark, folder), YEAR)


def weakness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return threats.weakness_ranking(read_feed(spark, folder), YEAR)


def severity_cube(spark: SparkSession, folder: str) -> DataFrame:
    return threats.severity_cube(read_feed(spark, folder))


def vendor_shared_cves(spark: SparkSession, folder: str) -> DataFrame:
    return vendors.vendor_shared_cves(_silver(spark, folder, shared=True)[1])


def release_exposure(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return exposure.release_exposure(_affected(spark, folder))


# Past states of the records.


def core_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the history table to `target`, replacing an earlier one, and return it."""
    target = target or fresh_location(spark, "core_history")
    tables.path_sink(history.core_history(read_feed(spark, folder), read_deltas(spark, folder), YEAR), target)
    return tables.path_scan(spark, target)


def unscored_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return history.unscored_backlog(core_history(spark, folder))


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.field_changes(read_feed(spark, folder), read_deltas(spark, folder))


# Watching the change feed.


def critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "critical_alerts")
    source, glob = stream_source(spark, table_path(folder, DELTAS))
    return alerts.critical_alerts(spark, read_feed(spark, folder), source, f"{work}/alerts", f"{work}/checkpoint", glob=glob)


def delivery_bursts(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_location(spark, "delivery_bursts")
    source, glob = stream_source(spark, table_path(folder, DELTAS))
    return burst_stream.delivery_bursts(spark, source, f"{work}/deliveries", f"{work}/checkpoint", glob=glob)
