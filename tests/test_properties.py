"""Results do not depend on input order or partitioning; laws between layers hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, sort_key, spark_rows
from vulnspark.operators import analytics, bronze, silver, vendors, versions


@pytest.fixture(scope="module")
def feed(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.01")
    return spark.read.parquet(os.path.join(folder, "cve_feed.parquet")), folder


def shuffled(df, seed: int, partitions: int):
    return df.orderBy(F.rand(seed)).repartition(partitions)


def results(feed_df):
    core, affected = silver.core_and_affected_from_feed(feed_df)
    return {
        "core": spark_rows(core),
        "affected": spark_rows(affected.select("cve_id", "vendor", "product")),
        "top_vendors": spark_rows(analytics.top_vendors(affected)),
        "concentration": spark_rows(analytics.vendor_concentration(affected)),
        "severity": spark_rows(vendors.vendor_severity_breakdown(core, affected)),
        "dedup": spark_rows(silver.core_dedup_latest(feed_df)),
        "audit": spark_rows(bronze.ingest_audit(feed_df)),
    }


ORDERED = {"top_vendors", "concentration"}


@pytest.mark.parametrize("seed,partitions", [(1, 1), (7, 3), (42, 13)])
def test_order_and_partitioning_do_not_matter(feed, seed, partitions):
    feed_df, _ = feed
    base = results(feed_df)
    other = results(shuffled(feed_df, seed, partitions))
    for name, rows in base.items():
        if name in ORDERED:
            assert other[name] == rows, name
        else:
            assert sorted(other[name], key=sort_key) == sorted(rows, key=sort_key), name


def test_layer_laws(feed):
    feed_df, _ = feed
    core, affected = silver.core_and_affected_from_feed(feed_df)
    assert core.count() == bronze.bronze_records(feed_df).count()
    assert affected.join(core, "cve_id", "left_anti").count() == 0
    tiers = {r.segment: r.cves for r in analytics.vendor_concentration(affected).collect()}
    assert (tiers["Top 10 vendors"] or 0) <= (tiers["Top 25 vendors"] or 0) <= (tiers["All vendors"] or 0)
    quarantined = bronze.feed_quarantine(feed_df).count()
    assert quarantined + core.count() == feed_df.count()


def test_current_versions_ignore_delivery_order(spark, feed):
    feed_df, folder = feed
    deltas = spark.read.parquet(os.path.join(folder, "cve_deltas.parquet"))
    all_versions = versions.export_versions(feed_df).unionByName(versions.delta_versions(deltas))
    base = sorted(spark_rows(versions.current_versions(all_versions)), key=sort_key)
    again = versions.current_versions(shuffled(all_versions.unionByName(all_versions), 3, 5))
    assert sorted(spark_rows(again), key=sort_key) == base
