"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vulnspark.operators import analytics, approx, silver


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(spark, request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return silver.core_and_affected_from_feed(spark.read.parquet(os.path.join(folder, "cve_feed.parquet")))


def test_distinct_vendors_within_bounds(layers):
    _, affected = layers
    got = approx.approx_distinct_vendors(affected).first()
    exact = affected.where(F.col("vendor").isNotNull()).select("vendor").distinct().count()
    assert got.rows == affected.count()
    if exact < 100:
        assert got.distinct_vendors == exact
    else:
        assert abs(got.distinct_vendors - exact) <= 0.05 * exact


def test_vendor_cve_counts_within_bounds(layers):
    _, affected = layers
    got = {r.vendor: (r.approx_cves, r.rows) for r in approx.approx_vendor_cve_counts(affected).collect()}
    exact = {r.vendor: (r.vulnerability_count, r.affected_products_count) for r in analytics.vendor_counts(affected).collect()}
    assert set(got) == set(exact)
    for vendor, (cves, rows) in exact.items():
        estimate, got_rows = got[vendor]
        assert got_rows == rows
        bound = 1 if cves < 20 else 0.05 * cves
        assert abs(estimate - cves) <= bound


def test_small_cardinalities_are_exact(spark):
    for n in (1, 7, 50, 99, 150):
        frame = spark.range(n).select(F.concat(F.lit("vendor-"), F.col("id").cast("string")).alias("vendor"))
        assert approx.approx_distinct_vendors(frame).first().distinct_vendors == n


def test_latency_quantiles_rank_within_one_percent(layers):
    core, _ = layers
    days = sorted(r.days for r in analytics.latency_population(core).select("days").collect())
    got = approx.latency_quantiles(core).first()
    assert got.records == len(days)
    n = len(days)
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = next(i for i, v in enumerate(days, start=1) if i >= math.ceil(q * n))
        assert value in days
        ranks = [i for i, v in enumerate(days, start=1) if v == value]
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_assigner_latency_quantiles_rank_within_one_percent(spark):
    from vulnspark.plans import jobs

    folder = os.path.join(data_root(), "sf0.01")
    got = {r.assigner_org_id: r for r in jobs.assigner_latency_quantiles(spark, folder).collect()}
    rows = jobs.assigner_latency(spark, folder).collect()
    bronze_rows = jobs._bronze(spark, folder)
    from vulnspark.functions.documents import metadata
    from vulnspark.operators.silver import core_columns

    population = analytics.latency_population(
        bronze_rows.select(metadata("assignerOrgId").alias("org"), *core_columns())
    ).select("org", "days").collect()
    by_org = {}
    for r in population:
        by_org.setdefault(r.org, []).append(r.days)
    assert set(got) == set(by_org) == {r.assigner_org_id for r in rows}
    for org, days in by_org.items():
        days.sort()
        n = len(days)
        assert got[org].records == n
        for q, value in ((0.5, got[org].p50), (0.9, got[org].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i for i, v in enumerate(days, start=1) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
