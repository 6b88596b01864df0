"""Expected results on the hand-written edge feed, row order included."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.edge_feed import edge_feed
from vulnspark.operators import analytics, bronze, profile, silver, vendors


@pytest.fixture(scope="module")
def layers(spark):
    feed = edge_feed(spark)
    core, affected = silver.core_and_affected_from_feed(feed)
    return feed, core, affected


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_audit(layers):
    feed, _, _ = layers
    assert rows(bronze.ingest_audit(feed)) == [(11, 7, 0, 7)]


def test_quarantine_reasons(layers):
    feed, _, _ = layers
    got = sorted(((r.cve_id, r.reason) for r in bronze.feed_quarantine(feed).collect()), key=lambda t: (t[0] or "", t[1]))
    assert got == [
        (None, "malformed"),
        ("CVE-2024-0008", "other_year"),
        ("CVE-2024-0009", "missing_date"),
        ("CVE-2024-0010", "bad_date"),
    ]


def test_core_rows(layers):
    _, core, _ = layers
    by_id = {r.cve_id: r for r in core.collect()}
    assert sorted(by_id) == [
        "CVE-2023-0006", "CVE-2024-0001", "CVE-2024-0002", "CVE-2024-0003",
        "CVE-2024-0004", "CVE-2024-0005", "CVE-2024-0007",
    ]
    assert by_id["CVE-2024-0001"].description == "primero"
    assert by_id["CVE-2024-0003"].cvss_base_score == 5.0 and by_id["CVE-2024-0003"].cvss_severity is None
    assert by_id["CVE-2024-0004"].cvss_base_score is None
    assert by_id["CVE-2023-0006"].cvss_base_score == 3.1
    assert by_id["CVE-2024-0002"].cvss_severity == "HIGH"
    assert by_id["CVE-2024-0005"].description is None


def test_profiles(layers):
    _, core, affected = layers
    assert rows(profile.core_profile(core)) == [(7, 7, 5, 6, 1)]
    assert rows(profile.explode_fanout(affected)) == [(5, 7, 1.4)]
    summary = dict(rows(profile.silver_summary(core, affected)))
    assert summary == {
        "Core CVE Records": "7",
        "Total Vendor/Product Records": "7",
        "Unique CVEs in Affected Products": "5",
        "Unique Vendors": "4",
        "Avg Products per CVE": "1.4",
    }


def test_gold_analyses(layers):
    _, core, affected = layers
    assert rows(analytics.yearly_counts(core)) == [(2024, 7)]
    assert rows(analytics.publication_latency(core)) == [(6.4, 0, 19, 5)]
    assert rows(analytics.monthly_counts(core)) == [
        ("Jan", 2), ("Feb", 1), ("Apr", 1), ("Jul", 1), ("Oct", 1), ("Dec", 1)
    ]
    assert rows(analytics.risk_distribution(core)) == [
        ("NONE", 1, 25.0), ("CRITICAL", 1, 25.0), ("HIGH", 1, 25.0), ("LOW", 1, 25.0)
    ]
    assert rows(analytics.top_vendors(affected)) == [
        ("acme", 2, 3), ("Acme", 1, 1), ("globex", 1, 1), ("n/a", 1, 1)
    ]
    assert rows(analytics.state_distribution(core)) == [("PUBLISHED", 6, 85.71), ("REJECTED", 1, 14.29)]
    assert rows(analytics.vendor_concentration(affected)) == [
        ("Top 10 vendors", 5, 100.0), ("Top 25 vendors", 5, 100.0), ("All vendors", 5, 100.0)
    ]
    assert rows(analytics.vendor_concentration(affected, tiers=(1,)))[0] == ("Top 1 vendors", 2, 40.0)
    assert rows(analytics.monthly_trends(core)) == [("Jan", 2, 6.45), ("Feb", 1, 0.0), ("Apr", 1, 7.5), ("Jul", 1, 5.0)]
    assert rows(analytics.seasonal_patterns(core)) == [("Winter", 3, 4.3), ("Spring", 1, 7.5), ("Summer", 1, 5.0)]
    assert sorted(rows(analytics.products_by_severity(core, affected))) == [
        ("CVE-2024-0001", "CRITICAL", "acme", "a"), ("CVE-2024-0001", "CRITICAL", "globex", "b")
    ]


def test_best_metric_reads_past_the_first_element(layers):
    feed, _, _ = layers
    best = {r.cve_id: r for r in silver.cvss_best_metric(bronze.bronze_records(feed)).collect()}
    assert (best["CVE-2024-0004"].cvss_version, best["CVE-2024-0004"].cvss_base_score) == ("3.1", 8.8)
    assert best["CVE-2024-0004"].cvss_severity == "HIGH"
    assert (best["CVE-2024-0003"].cvss_version, best["CVE-2024-0003"].cvss_severity) == ("2.0", None)
    assert best["CVE-2024-0005"].cvss_version is None


def test_score_bands_and_mismatch(layers):
    _, core, _ = layers
    bands = {r.cve_id: r.cvss_band for r in analytics.score_bands(core).collect()}
    assert bands["CVE-2024-0001"] == "CRITICAL" and bands["CVE-2024-0007"] is None
    assert bands["CVE-2024-0003"] == "MEDIUM"
    assert rows(analytics.severity_score_mismatch(core)) == []


def test_latency_counts_calendar_days(layers):
    _, core, _ = layers
    days = {r.cve_id: r.days for r in analytics.latency_population(core).collect()}
    assert days == {
        "CVE-2024-0001": 10, "CVE-2024-0002": 1, "CVE-2024-0005": 19, "CVE-2023-0006": 2, "CVE-2024-0007": 0
    }


def test_vendor_views(layers):
    _, core, affected = layers
    fanout = rows(vendors.cve_vendor_fanout(core, affected))
    assert fanout == [(0, 3), (1, 3), (2, 1)]
    assert sum(c for _, c in fanout) == 7
    dups = rows(vendors.duplicate_affected_entries(affected))
    assert dups == [("CVE-2024-0002", "acme", "a", 2)]
    first_last = {r.vendor: r for r in vendors.vendor_first_last_seen(core, affected).collect()}
    assert first_last["acme"].first_published == dt.datetime(2024, 1, 15, 10, 0)
    assert first_last["Acme"].first_published == dt.datetime(2024, 1, 1, 4, 30)


def test_description_language_mix(layers):
    feed, _, _ = layers
    mix = {r.lang: (r.records, r.english_later) for r in silver.description_language_mix(bronze.bronze_records(feed)).collect()}
    assert mix == {"es": (1, 1), None: (6, 0)}


def test_score_gap_reasons(layers):
    feed, _, _ = layers
    reasons = dict(rows(silver.score_gap_reasons(bronze.bronze_records(feed))))
    assert reasons == {"later_element_scored": 1, "no_metrics": 1}


def test_best_metric_policy_in_core(layers, spark):
    feed, _, _ = layers
    best = {r.cve_id: r for r in silver.silver_core(bronze.bronze_records(feed), "best").collect()}
    assert (best["CVE-2024-0004"].cvss_base_score, best["CVE-2024-0004"].cvss_severity) == (8.8, "HIGH")
    assert best["CVE-2023-0006"].cvss_base_score == 3.1
    with pytest.raises(ValueError):
        silver.silver_core(bronze.bronze_records(feed), "latest")


def test_only_single_objects_are_documents(spark):
    # Made-up documents with something around the object.
    from vulnspark.functions.documents import parse_documents

    record = '{"dataType": "CVE_RECORD", "cveMetadata": {"cveId": "CVE-2024-1"}}'
    good = [record, f"\n{record}\r\n", f"\t{record}\t"]
    bad = [f"{record} junk }}", f"{record}{record}", f"{record},{record}", record.replace('"', "'"), "", "[]", "1", record[:-1], None]
    bad += [f"{record}]", f"{record}] junk", f"{record}] }}", f"{record}}}", f"{record}][{record}", f"[{record}]", '{"a": NaN}']
    rows = parse_documents(spark.createDataFrame([(d,) for d in good + bad], "json_data string")).collect()
    assert [r.malformed for r in rows] == [False] * len(good) + [True] * len(bad)
    assert all(r.doc.cveMetadata.cveId == "CVE-2024-1" for r in rows[: len(good)])


def test_a_repeated_record_counts_once_in_the_average_score(spark):
    from vulnspark.operators.vendors import vendor_avg_score

    core = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("b", 4.0)], "cve_id string, cvss_base_score double")
    affected = spark.createDataFrame([("a", "v"), ("b", "v")], "cve_id string, vendor string")
    assert [(r.scored_cves, r.avg_score) for r in vendor_avg_score(core, affected).collect()] == [(2, 3.0)]
    rescored = spark.createDataFrame([("a", 2.0), ("a", 6.0), ("b", 4.0)], core.schema)
    assert [(r.scored_cves, r.avg_score) for r in vendor_avg_score(rescored, affected).collect()] == [(2, 5.0)]


def test_of_versions_updated_together_the_greater_document_counts(spark):
    # Made-up versions of three records; only the first has different documents at its latest update.
    def version(cve_id, state, day):
        dates = f'"datePublished":"2024-01-01T00:00:00Z","dateUpdated":"2024-02-{day:02d}T00:00:00Z"'
        return (f'{{"cveMetadata":{{"cveId":"{cve_id}",{dates},"state":"{state}"}}}}',)

    rows = [version("a", state, 2) for state in ("K", "Z", "B", "Z")] + [version("a", "ZZ", 1)]
    rows += [version("b", "X", 3), version("b", "X", 3), version("b", "Y", 2), version("c", "Q", 1)]
    found = silver.core_dedup_latest(spark.createDataFrame(rows, "json_data string")).collect()
    assert sorted((r.cve_id, r.state) for r in found) == [("a", "Z"), ("b", "X"), ("c", "Q")]


def test_gold_analysis_holds_the_nine_results(spark, scratch):
    import json

    from tests.edge_feed import edge_feed
    from vulnspark.operators import analytics
    from vulnspark.plans import jobs

    edge_feed(spark).write.parquet(f"{scratch}/cve_feed.parquet")
    found = {}
    for row in jobs.gold_analysis(spark, scratch).collect():
        name, result = row[0], json.loads(row[-1])
        found.setdefault(name, []).append(result)
    assert len(found) == 9
    core, affected = silver.core_and_affected_from_feed(edge_feed(spark))
    for name, table in {
        "yearly_counts": analytics.yearly_counts(core),
        "risk_distribution": analytics.risk_distribution(core),
        "top_vendors": analytics.top_vendors(affected),
        "monthly_trends": analytics.monthly_trends(core, 2024),
        "vendor_concentration": analytics.vendor_concentration(affected),
    }.items():
        want = [json.loads(text) for text in table.toJSON().collect()]
        plain = [{k: v for k, v in row.items() if v is not None} for row in found[name]]
        assert sorted(map(str, plain)) == sorted(map(str, want)), name


def test_version_ranges_of_affected_entries(spark):
    from vulnspark.schema import VERSIONS

    versions = [("1.0", "affected", "semver", "2.0", None, [("1.5", "unaffected")]), ("3", "unaffected", None, None, "4", None)]
    rows = [("a", "v", "p", versions), ("b", "v", None, []), ("c", None, "p", None)]
    table = spark.createDataFrame(rows, f"cve_id string, vendor string, product string, versions {VERSIONS.simpleString()}")
    assert [tuple(r) for r in silver.affected_version_ranges(table).collect()] == [
        ("a", "v", "p", 0, "1.0", "affected", "semver", "2.0", None, 1),
        ("a", "v", "p", 1, "3", "unaffected", None, None, "4", None),
    ]
