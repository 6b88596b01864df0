"""Record history and change log on hand-written versions, and their laws on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tests.conftest import data_root, sort_key, spark_rows
from vulnspark.operators import history
from vulnspark.plans import jobs

UTC = dt.timezone.utc


def document(cve_id, updated, published="2024-03-01T00:00:00Z", score=None, affected=(), **metadata):
    cvss = [{"cvssV3_1": {"baseScore": score, "baseSeverity": "HIGH"}}] if score is not None else []
    entries = [{"vendor": v, "product": p} for v, p in affected]
    dates = {"datePublished": published, "dateUpdated": updated}
    return json.dumps({"cveMetadata": {"cveId": cve_id, **dates, **metadata}, "containers": {"cna": {"metrics": cvss, "affected": entries}}})


def day(n, month=4):
    return f"2024-{month:02d}-{n:02d}T00:00:00Z"


def tables(spark, feed, deltas):
    """Made-up export and change feed; deltas are (delta_id, document), fetched in the order of their ids."""
    times = [(i, dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(hours=i), "updated", d) for i, d in deltas]
    return (
        spark.createDataFrame([(d,) for d in feed], "json_data string"),
        spark.createDataFrame(times, "delta_id long, fetched_at timestamp, change_type string, json_data string"),
    )


def test_late_versions_take_their_place(spark):
    feed = [document("a", day(1), score=1.0), document("a", None, score=9.0), document("b", day(1)), "{cut off"]
    deltas = [
        (1, document("a", day(9), score=3.0)),
        (2, document("a", day(5), score=2.0)),
        (2, document("a", day(5), score=2.0)),
        (3, document("a", day(1), score=1.5)),
        (4, document("b", day(3), published="2023-01-01T00:00:00Z")),
    ]
    rows = history.core_history(*tables(spark, feed, deltas)).collect()
    spans = sorted(
        (r.cve_id, r.date_updated.day if r.date_updated else 0, r.valid_to.day if r.valid_to else None, r.cvss_base_score) for r in rows
    )
    # The fifth of April came after the ninth; of two versions of the first the delivered one counts.
    assert spans == [("a", 0, 1, 9.0), ("a", 1, 5, 1.5), ("a", 5, 9, 2.0), ("a", 9, None, 3.0), ("b", 1, 3, None)]


@pytest.mark.parametrize("same", [0, history.START_LENGTH])
def test_of_different_documents_with_one_update_time_the_greatest_counts(spark, same):
    # Made-up records; the short name decides, late in the document or early, though the lower score has the greater one.
    feed, ids = [], [f"r{i}" for i in range(8)]
    for i, name in enumerate(ids):
        updated = day(1) if i % 2 else None
        feed += [document(name, updated, score=s, assignerShortName="x" * same + last) for s, last in ((9.0, "a"), (2.0, "b"))]
    feed += [*feed, document("once", day(1), score=4.0), document("once", day(1), score=4.0)]
    deltas = [(1, document("r1", day(1), score=5.0)), (2, document("r2", day(3), score=6.0))]
    rows = history.core_history(*tables(spark, feed, deltas)).collect()
    want = {name: 2.0 for name in ids} | {"once": 4.0, "r1": 5.0}
    assert sorted((r.cve_id, r.cvss_base_score) for r in rows) == sorted([*want.items(), ("r2", 6.0)])
    changes = history.field_changes(*tables(spark, feed, deltas)).collect()
    assert [(r.cve_id, r.field, r.old_value, r.new_value) for r in changes] == [("r2", "cvss_base_score", "2.0", "6.0")]


def test_past_states(spark):
    feed = [document("a", day(1), score=1.0), document("b", None)]
    stored = history.core_history(*tables(spark, feed, [(1, document("a", day(5), score=2.0))]))

    def scores(moment):
        return {r.cve_id: r.cvss_base_score for r in history.core_as_of(stored, moment).collect()}

    assert scores(dt.datetime(2024, 3, 1, tzinfo=UTC)) == {"b": None}
    assert scores(dt.datetime(2024, 4, 4, tzinfo=UTC)) == {"a": 1.0, "b": None}
    assert scores(dt.datetime(2024, 4, 5, tzinfo=UTC)) == {"a": 2.0, "b": None}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_open_versions_are_the_current_table(spark, name):
    folder = os.path.join(data_root(), name)
    kept = jobs.core_history(spark, folder).where("valid_to is null").drop("valid_to")
    current = jobs.core_upsert_deltas(spark, folder)
    assert sorted(spark_rows(kept), key=sort_key) == sorted(spark_rows(current), key=sort_key)


def test_backlog_follows_scores(spark):
    published = {"state": "PUBLISHED"}
    feed = [document("a", day(1), **published), document("b", None, **published), document("c", day(2), state="REJECTED")]
    deltas = [(1, document("a", day(3), score=5.0, **published)), (2, document("a", day(6), **published))]
    found = history.unscored_backlog(history.core_history(*tables(spark, feed, deltas))).orderBy("day").collect()
    assert [(r.day.day, r.records, r.unscored) for r in found] == [(1, 2, 2), (2, 2, 2), (3, 2, 1), (4, 2, 1), (5, 2, 1), (6, 2, 2)]


def test_backlog_without_dates(spark):
    undated = history.core_history(*tables(spark, [document("a", None)], []))
    assert history.unscored_backlog(undated).collect() == []


def test_changes_field_by_field(spark):
    feed = [
        document("a", day(1), state="PUBLISHED", affected=[("v", "p"), ("w", None)], dateReserved="2024-01-01T05:00:00Z"),
        document("b", day(1)),
    ]
    deltas = [
        # The same date in another zone, the entries in another order and twice.
        (1, document("a", day(2), state="PUBLISHED", affected=[("w", None), ("v", "p"), ("v", "p")], dateReserved="2024-01-01T00:00:00-05:00")),
        (2, document("a", day(3), score=7.5, affected=[("v", "q")], dateReserved="2024-01-01T05:00:00Z")),
    ]
    rows = history.field_changes(*tables(spark, feed, deltas)).collect()
    assert {r.date_updated.astimezone(UTC).day for r in rows} == {3} and {r.cve_id for r in rows} == {"a"}
    assert {(r.field, r.change, r.old_value, r.new_value) for r in rows} == {
        ("state", "cleared", "PUBLISHED", None),
        ("cvss_base_score", "set", None, "7.5"),
        ("cvss_severity", "set", None, "HIGH"),
        ("affected", "changed", '[{"vendor":"v","product":"p"},{"vendor":"w"}]', '[{"vendor":"v","product":"q"}]'),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_agree_with_the_history(spark, name):
    folder = os.path.join(data_root(), name)
    versions = history.core_history(jobs.read_feed(spark, folder), jobs.read_deltas(spark, folder), year=None).collect()
    fields = [f for f in history.LOGGED_FIELDS if f != "affected"]
    by_id = {}
    for r in sorted(versions, key=lambda r: (r.cve_id, r.date_updated is not None, r.date_updated or 0)):
        by_id.setdefault(r.cve_id, []).append(r)
    want = Counter(
        (new.cve_id, new.date_updated, f, "set" if old[f] is None else "cleared" if new[f] is None else "changed")
        for versions in by_id.values()
        for old, new in zip(versions, versions[1:])
        for f in fields
        if old[f] != new[f]
    )
    found = jobs.field_changes(spark, folder).where("field != 'affected'").collect()
    assert Counter((r.cve_id, r.date_updated, r.field, r.change) for r in found) == want
    assert want
