"""Staging documents as text lines and reading them back as JSON lines."""

from __future__ import annotations

import json
import os

from tests.conftest import data_root
from tests.edge_feed import EDGE_DOCUMENTS
from vulnspark.plans import jobs
from vulnspark.sources import feed as feed_io
from vulnspark.sources.workspace import checkpoint_root


def staging_folders(spark):
    root = checkpoint_root(spark).replace("file:", "") + "/vulnspark"
    if not os.path.isdir(root):
        return set()
    return {name for name in os.listdir(root) if name.startswith(feed_io.STAGING_PURPOSE)}


def test_stage_json_text_splits_on_line_breaks(spark, scratch):
    pretty = json.dumps(json.loads(EDGE_DOCUMENTS[0]), indent=2)
    documents = [EDGE_DOCUMENTS[1], pretty, "{cut", "trailing\n"]
    feed = spark.createDataFrame([(d,) for d in documents], "json_data string")
    lines = feed_io.stage_json_text(feed, f"{scratch}/staged")
    expected = sum(d.count("\n") + 1 for d in documents)
    assert lines.count() == expected
    assert sorted(r.line for r in lines.collect()) == sorted(
        line for d in documents for line in d.split("\n")
    )


def test_json_lines_scan_flags_partial_documents(spark, scratch):
    pretty = json.dumps(json.loads(EDGE_DOCUMENTS[0]), indent=2)
    documents = [EDGE_DOCUMENTS[1], pretty, "{cut", "   ", '{"dataType": "x"}']
    feed = spark.createDataFrame([(d,) for d in documents], "json_data string")
    before = staging_folders(spark)
    rows = feed_io.stage_and_scan(feed).collect()
    whole = [r for r in rows if not r.corrupt]
    assert sorted((r.cve_id or "") for r in whole) == ["", "CVE-2024-0002"]
    non_blank = [line for d in documents for line in d.split("\n") if line.strip()]
    assert len(rows) == len(non_blank)
    assert sum(r.corrupt for r in rows) == len(non_blank) - 2
    assert staging_folders(spark) == before


def test_json_lines_scan_survives_documents_without_ids(spark, scratch):
    feed = spark.createDataFrame([('{"a": 1}',), ("[1, 2]",)], "json_data string")
    rows = feed_io.stage_and_scan(feed).collect()
    assert [(r.cve_id, r.corrupt) for r in rows] == [(None, False), (None, True)]


def test_json_lines_scan_skips_blank_lines_and_accepts_keys_that_differ_by_case(spark, scratch):
    # Lines made up for the test.
    lines = ['{"cveMetadata":{"cveId":"CVE-1"},"a":1,"A":2}\t', "\t", " ", '{"cveMetadata":']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/lines")
    rows = feed_io.json_lines_scan(spark, f"{scratch}/lines").collect()
    assert sorted((r.corrupt, r.cve_id) for r in rows) == [(False, "CVE-1"), (True, None)]


def test_silver_jobs_replace_the_table_at_their_target(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    first = jobs.silver_core(spark, folder, f"{scratch}/core").count()
    assert first > 0
    assert jobs.silver_core(spark, folder, f"{scratch}/core").count() == first
    assert spark.read.parquet(f"{scratch}/core").count() == first


def test_json_lines_scan_accepts_only_single_objects(spark, scratch):
    # Made-up lines with something around the object, or an object given as text.
    record = '{"cveMetadata": {"cveId": "CVE-2024-1"}}'
    lines = [f"{record} junk }}", record + record, f"{record}}}", "{'a':1}", f"[{record}]", record, '{"cveMetadata": "none"}', "{}"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    rows = feed_io.json_lines_scan(spark, f"{scratch}/lines").collect()
    assert [r.corrupt for r in rows] == [True] * 5 + [False] * 3
    assert [r.cve_id for r in rows] == [None] * 5 + ["CVE-2024-1", None, None]
