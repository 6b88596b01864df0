"""The gated pipeline: writes, reruns, gate failures, registration and inventory."""

from __future__ import annotations

import os

import pytest

from tests.edge_feed import EDGE_DOCUMENTS, edge_feed
from vulnspark.operators import quality
from vulnspark.plans import pipeline
from vulnspark.sources import feed as feed_io
from vulnspark.sources import tables


def listing(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for name in files:
            path = os.path.join(root, name)
            with open(path, "rb") as handle:
                out[os.path.relpath(path, folder)] = handle.read()
    return out


def layer_rows(spark, target):
    bronze, core, affected = pipeline.stored_layers(spark, target)
    return (
        sorted(tuple(r) for r in bronze.collect()),
        sorted(tuple(r) for r in core.select("cve_id", "cvss_base_score").collect()),
        sorted((r.cve_id, r.vendor or "", r.product or "") for r in affected.collect()),
    )


def test_run_pipeline_writes_three_layers(spark, scratch):
    counts = pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    assert dict((r.layer, r.rows) for r in counts.collect()) == {"Bronze": 7, "Silver Core": 7, "Silver Products": 7}
    bronze, core, affected = pipeline.stored_layers(spark, scratch)
    assert bronze.columns == ["cve_id", "state", "date_published", "json_data"]
    assert core.count() == bronze.count()
    assert affected.join(core, "cve_id", "left_anti").count() == 0


def test_rerun_leaves_identical_tables(spark, scratch):
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    first = layer_rows(spark, scratch)
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    assert layer_rows(spark, scratch) == first


@pytest.mark.parametrize(
    "documents,minimum,failing",
    [
        (EDGE_DOCUMENTS, 8, "min_rows"),
        ([EDGE_DOCUMENTS[0].replace('"cveId":"CVE-2024-0001",', "")] + EDGE_DOCUMENTS[1:], 1, "not_null_id"),
        (EDGE_DOCUMENTS + [EDGE_DOCUMENTS[0]], 1, "unique_id"),
    ],
)
def test_failed_gate_changes_nothing(spark, scratch, documents, minimum, failing):
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    before = listing(scratch)
    with pytest.raises(quality.GateError) as raised:
        pipeline.run_pipeline(spark, edge_feed(spark, documents), scratch, minimum=minimum)
    assert [r["check"] for r in raised.value.failed] == [failing]
    assert listing(scratch) == before


def test_gate_report_never_fails(spark):
    from vulnspark.operators.bronze import bronze_records

    report = {r.check: r for r in quality.gate_report(bronze_records(edge_feed(spark)), 30000).collect()}
    assert report["min_rows"].observed == 7 and report["min_rows"].passed is False
    assert report["not_null_id"].passed and report["unique_id"].passed


def test_unique_check_counts_null_as_one_value(spark):
    frame = spark.createDataFrame([("a",), (None,), (None,)], "cve_id string")
    row = quality.check_unique(frame).first()
    assert (row.observed, row.expected, row.passed) == (2, 3, False)


def test_register_table_twice_gives_same_table(spark, scratch):
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    paths = pipeline.LayerPaths(scratch)
    props = {"quality": "bronze", "layer.source": "tests"}
    first = tables.table_from_path(spark, paths.bronze, "edge_bronze.records", properties=props, schema_location=f"{scratch}/catalog")
    rows = sorted(tuple(r) for r in first.collect())
    again = tables.table_from_path(spark, paths.bronze, "edge_bronze.records", properties=props, schema_location=f"{scratch}/catalog")
    assert sorted(tuple(r) for r in again.collect()) == rows
    shown = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES edge_bronze.records").collect()}
    assert shown["quality"] == "bronze" and shown["layer.source"] == "tests"


def test_table_inventory(spark, scratch):
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1)
    paths = pipeline.LayerPaths(scratch)
    for name, path in (("bronze", paths.bronze), ("core", paths.core), ("affected_products", paths.affected)):
        tables.table_from_path(spark, path, f"edge_layers.{name}", schema_location=f"{scratch}/catalog2")
    inventory = {r.table: r for r in tables.table_inventory(spark, "edge_layers").collect()}
    assert {k: (v.columns, v.rows) for k, v in inventory.items()} == {
        "bronze": (4, 7), "core": (8, 7), "affected_products": (4, 7)
    }
    assert all(v.files >= 1 and v.bytes > 0 for v in inventory.values())


def test_feed_scan_requires_a_string_document_column(spark):
    with pytest.raises(feed_io.FeedSchemaError):
        feed_io.require_document_column(spark.createDataFrame([(1,)], "json_data int"))
    with pytest.raises(feed_io.FeedSchemaError):
        feed_io.require_document_column(spark.createDataFrame([("x",)], "doc string"))
    kept = feed_io.require_document_column(spark.createDataFrame([("x", 1)], "json_data string, other int"))
    assert kept.columns == ["json_data"]


def test_gate_checks_from_counts_agree_with_the_report(spark):
    from vulnspark.operators.bronze import bronze_records

    feed = edge_feed(spark, EDGE_DOCUMENTS + [EDGE_DOCUMENTS[0]])
    report = sorted((r.check, r.observed, r.expected, r.passed) for r in quality.gate_report(bronze_records(feed), 5).collect())
    from vulnspark.operators.bronze import ingest_audit

    audit = ingest_audit(feed).first()
    checks = quality.gate_checks(audit.year_count, audit.null_ids, audit.distinct_ids, 5)
    assert sorted((c["check"], c["observed"], c["expected"], c["passed"]) for c in checks) == report


def test_pipeline_reports_audit_and_profiles(spark, scratch):
    lines = []
    pipeline.run_pipeline(spark, edge_feed(spark), scratch, minimum=1, report=lines.append)
    text = "\n".join(lines)
    for title in ("ingest audit", "core profile", "severity counts", "vendor profile", "explode fanout"):
        assert title in text
    assert "raw_count': 11" in text and "total_records=7" in text


def test_table_sink_and_scan_round_trip(spark, scratch):
    from vulnspark.operators.silver import core_and_affected_from_feed

    core, _ = core_and_affected_from_feed(edge_feed(spark))
    expected = sorted(tuple(r) for r in core.collect())
    tables.table_sink(core, "edge_silver.core", path=f"{scratch}/core")
    tables.table_sink(core, "edge_silver.core", path=f"{scratch}/core")
    assert sorted(tuple(r) for r in tables.table_scan(spark, "edge_silver.core").collect()) == expected


def test_path_sink_sets_file_count_and_replaces(spark, scratch):
    frame = spark.range(100).withColumnRenamed("id", "n")
    tables.path_sink(frame, f"{scratch}/t", partitions=4)
    files = [f for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet")]
    assert len(files) == 4
    tables.path_sink(frame.limit(10), f"{scratch}/t")
    assert tables.path_scan(spark, f"{scratch}/t").count() == 10


def test_sql_over_view(spark):
    from vulnspark.operators.silver import core_and_affected_from_feed

    core, _ = core_and_affected_from_feed(edge_feed(spark))
    result = tables.sql_over_view(core, "edge_core", "SELECT state, count(*) AS n FROM edge_core GROUP BY state")
    assert sorted(tuple(r) for r in result.collect()) == [("PUBLISHED", 6), ("REJECTED", 1)]
