"""Plan properties: no Python evaluation, no shuffle where none is needed, pruned scans."""

from __future__ import annotations

import inspect
import os

import pytest

from tests.conftest import data_root
from vulnspark.operators import bronze, silver
from vulnspark.plans import jobs
from vulnspark.plans.pipeline import LayerPaths
from vulnspark.sources import tables
from vulnspark.streaming.common import new_rows
from tests.edge_feed import edge_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

# Jobs that write or stream; their returned DataFrame is a plain read-back.
WRITING = {
    "bronze_ingest", "run_all_layers", "bronze_register_table", "table_inventory", "stage_json_text",
    "json_lines_scan", "silver_normalize", "feed_quarantine", "delta_quarantine", "core_upsert_deltas",
    "affected_upsert_deltas", "top_vendors_current", "delta_dedup_stream", "delta_hourly_volume",
    "bronze_stream_ingest",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in WRITING:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"] and name not in ("read_feed", "read_deltas"):
            yield name


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_no_python_evaluation(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_silver_from_stored_bronze_does_not_shuffle(spark, scratch):
    paths = LayerPaths(scratch)
    tables.path_sink(bronze.bronze_records(edge_feed(spark)), paths.bronze)
    stored = tables.path_scan(spark, paths.bronze)
    for df in (silver.silver_core(stored), silver.silver_affected_products(stored)):
        assert "Exchange" not in plan_text(df)


def test_year_filter_reaches_the_stored_scan(spark, scratch):
    from pyspark.sql import functions as F

    from vulnspark.functions.dates import in_utc_year

    paths = LayerPaths(scratch)
    tables.path_sink(bronze.bronze_records(edge_feed(spark)), paths.bronze)
    stored = tables.path_scan(spark, paths.bronze).where(in_utc_year(F.col("date_published"), 2024)).select("cve_id")
    plan = plan_text(stored)
    assert "PushedFilters: [IsNotNull(date_published), GreaterThanOrEqual(date_published" in plan
    assert "ReadSchema: struct<cve_id:string,date_published:timestamp>" in plan


def _nodes_parsing_records(df) -> list[str]:
    """Plan nodes that evaluate the record parser (the schema mentions cveMetadata)."""
    found = []
    for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n"):
        node = line.strip(" :+-")
        if "from_json(" in node and "StructField(cveMetadata" in node:
            found.append(node.split(" ")[0])
    return found


def test_documents_are_parsed_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for df in (bronze.bronze_records(jobs.read_feed(spark, folder)), jobs.yearly_counts(spark, folder)):
        assert _nodes_parsing_records(df) == ["Generate"]


@pytest.mark.parametrize("job", [jobs.vendor_severity_breakdown, jobs.core_dedup_latest, jobs.field_changes])
def test_what_needs_documents_twice_reads_one_checkpointed_parse(spark, job):
    folder = os.path.join(data_root(), "sf0.001")
    df = job(spark, folder)
    assert _nodes_parsing_records(df) == []
    assert "json_data" not in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [jobs.layer_counts, jobs.vendor_name_variants])
def test_one_scan_of_the_feed(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_compared_fields_are_shuffled_once(spark):
    # Spark calls columns _w0, _w1 ... that it computes for a window beside those asked for.
    plan = plan_text(jobs.field_changes(spark, os.path.join(data_root(), "sf0.001")))
    assert "Window [lag(" in plan and "_w0" not in plan


def test_only_a_target_that_exists_is_looked_up(spark, scratch):
    # Ids made up for the test; one comes twice, and a null id equals no other.
    target, batch = f"{scratch}/bronze", spark.createDataFrame([("a",), ("a",), (None,)], "cve_id string")
    first = new_rows(batch, target, ["cve_id"], batch.schema)
    assert "Join" not in plan_text(first) and "Exchange" not in plan_text(first)
    first.write.parquet(target)
    assert spark.read.parquet(target).count() == 3
    later = new_rows(batch.union(spark.createDataFrame([("b",)], batch.schema)), target, ["cve_id"], batch.schema)
    assert sorted(r.cve_id or "" for r in later.collect()) == ["", "b"]
