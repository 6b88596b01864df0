"""Streams stopped, restarted and replayed give the same tables as one run.

The source table is split into several parquet files.  A first run sees only
some of them; a second run, on the same checkpoint, sees the rest; then the
last committed micro-batch is un-committed so that the next run replays it.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from tests.conftest import data_root, duck, duck_rows, sort_key, spark_rows
from vulnspark.operators import versions
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL
from vulnspark.streaming import alerts, bursts
from vulnspark.streaming import bronze as bronze_stream
from vulnspark.streaming import deltas as delta_stream


def split_table(source: str, folder: str, parts: int) -> list[str]:
    """Write source's rows, in order, as `parts` files with increasing modification times."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f".part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        staged.append(path)
    return staged


def publish(paths):
    """Make staged files visible to the stream (their names drop the leading dot)."""
    for path in paths:
        os.rename(path, os.path.join(os.path.dirname(path), os.path.basename(path)[1:]))


def uncommit_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def run_in_steps(files, start):
    publish(files[:2])
    start()
    publish(files[2:])
    start()


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_delta_dedup_survives_restarts(spark, scratch, sf001):
    source = f"{scratch}/src"
    files = split_table(os.path.join(sf001, "cve_deltas.parquet"), source, 4)
    target, checkpoint = f"{scratch}/dedup", f"{scratch}/ckpt"

    def start():
        return delta_stream.delta_dedup_stream(spark, source, target, checkpoint, glob="part-*.parquet", max_files_per_trigger=1)

    run_in_steps(files, start)
    uncommit_last_batch(checkpoint)
    result = start()
    got = sorted(spark_rows(result), key=sort_key)
    assert len({r[0] for r in got}) == len(got)
    assert got == sorted(duck_rows(duck(sf001), versions.DELTA_DEDUP_SQL), key=sort_key)


def test_hourly_volume_survives_restarts(spark, scratch, sf001):
    source = f"{scratch}/src"
    files = split_table(os.path.join(sf001, "cve_deltas.parquet"), source, 4)
    target, checkpoint = f"{scratch}/hourly", f"{scratch}/ckpt"

    def start():
        return delta_stream.delta_hourly_volume(spark, source, target, checkpoint, glob="part-*.parquet", max_files_per_trigger=1)

    run_in_steps(files, start)
    uncommit_last_batch(checkpoint)
    result = start()
    got = sorted(spark_rows(result), key=sort_key)
    assert got == sorted(duck_rows(duck(sf001), versions.DELTA_HOURLY_VOLUME_SQL), key=sort_key)


@pytest.mark.parametrize("reverse", [False, True])
def test_version_store_upsert_is_order_free_and_restartable(spark, scratch, sf001, reverse):
    source = f"{scratch}/src"
    files = split_table(os.path.join(sf001, "cve_deltas.parquet"), source, 4)
    if reverse:
        for i, path in enumerate(reversed(files)):
            os.utime(path, (1_800_000_000 + i * 60, 1_800_000_000 + i * 60))
        files = list(reversed(files))
    store = delta_stream.VersionStore(spark, f"{scratch}/store")
    store.seed(spark.read.parquet(os.path.join(sf001, "cve_feed.parquet")))
    checkpoint = f"{scratch}/ckpt"

    def start():
        delta_stream.apply_change_feed(spark, store, source, checkpoint, glob="part-*.parquet", max_files_per_trigger=1)

    run_in_steps(files, start)
    uncommit_last_batch(checkpoint)
    start()
    con = duck(sf001)
    assert sorted(spark_rows(store.core()), key=sort_key) == sorted(
        duck_rows(con, versions.CORE_UPSERT_DELTAS_SQL), key=sort_key
    )
    affected = store.affected().select("cve_id", "vendor", "product", "versions")
    assert sorted(spark_rows(affected), key=sort_key) == sorted(
        duck_rows(con, versions.AFFECTED_UPSERT_DELTAS_SQL), key=sort_key
    )


def test_bronze_stream_keeps_first_row_per_id(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    source = f"{scratch}/src"
    files = split_table(os.path.join(odd, "cve_feed.parquet"), source, 3)
    target, checkpoint = f"{scratch}/bronze", f"{scratch}/ckpt"

    def start():
        return bronze_stream.bronze_stream_ingest(spark, source, target, checkpoint, glob="part-*.parquet", max_files_per_trigger=1)

    run_in_steps(files, start)
    uncommit_last_batch(checkpoint)
    result = start()

    # Brute force: walk the raw rows in table order, keep the first bronze row per id.
    bronze_docs = {r[0]: r[1] for r in duck(odd).execute(SILVER_TABLES_SQL + "SELECT json_data, cve_id FROM bronze").fetchall()}
    expected, seen = [], set()
    for doc in pq.read_table(os.path.join(odd, "cve_feed.parquet")).column("json_data").to_pylist():
        if doc in bronze_docs and bronze_docs[doc] is not None and bronze_docs[doc] not in seen:
            seen.add(bronze_docs[doc])
            expected.append((bronze_docs[doc], doc))
    got = sorted((r.cve_id, r.json_data) for r in result.collect())
    assert got == sorted(expected)


def test_record_leaving_the_year_disappears_from_both_tables(spark, scratch):
    # Made-up documents: one record alone in its id-year partition, later
    # re-published outside 2024, and one record that stays.
    leaving = '{"cveMetadata":{"cveId":"CVE-2031-0001","datePublished":"2024-05-01T00:00:00Z","dateUpdated":"2024-05-01T00:00:00Z"},"containers":{"cna":{"affected":[{"vendor":"acme","product":"a"}]}}}'
    staying = '{"cveMetadata":{"cveId":"CVE-2024-0002","datePublished":"2024-06-01T00:00:00Z"},"containers":{"cna":{"affected":[{"vendor":"globex"}]}}}'
    moved = leaving.replace('"datePublished":"2024-05-01T00:00:00Z","dateUpdated":"2024-05-01T00:00:00Z"', '"datePublished":"2025-01-02T00:00:00Z","dateUpdated":"2025-01-02T00:00:00Z"')
    store = delta_stream.VersionStore(spark, f"{scratch}/store")
    store.seed(spark.createDataFrame([(leaving,), (staying,)], "json_data string"))
    assert sorted(r.cve_id for r in store.core().collect()) == ["CVE-2024-0002", "CVE-2031-0001"]
    deltas = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 3), "updated", moved)], "delta_id long, fetched_at timestamp, change_type string, json_data string"
    )
    store.apply(deltas)
    assert [r.cve_id for r in store.core().collect()] == ["CVE-2024-0002"]
    assert [(r.cve_id, r.vendor) for r in store.affected().collect()] == [("CVE-2024-0002", "globex")]
    # An older version arriving late changes nothing.
    store.apply(deltas.withColumn("delta_id", deltas.delta_id + 1).withColumn("json_data", deltas.json_data.substr(1, 0)))
    stale = deltas.withColumn("delta_id", deltas.delta_id + 2).withColumn("json_data", F.lit(leaving))
    store.apply(stale)
    assert [r.cve_id for r in store.core().collect()] == ["CVE-2024-0002"]


def ids(store):
    return sorted(r.cve_id for r in store.versions().collect())


def test_a_store_accepts_any_id_and_survives_stops(spark, scratch):
    # Documents made up for the test.
    def document(name, day):
        return f'{{"cveMetadata":{{"cveId":"{name}","datePublished":"2024-05-01T00:00:00Z","dateUpdated":"2024-05-{day}T00:00:00Z"}}}}'

    def deltas(number, *documents):
        rows = [(number + i, dt.datetime(2025, 1, 3), "updated", d) for i, d in enumerate(documents)]
        return spark.createDataFrame(rows, "delta_id long, fetched_at timestamp, change_type string, json_data string")

    root = f"{scratch}/store"
    store = delta_stream.VersionStore(spark, root)
    assert ids(store) == []
    store.seed(spark.createDataFrame([(document(f"CVE-2024-000{i}", "01"),) for i in range(5)], "json_data string"))
    seeded = [f"CVE-2024-000{i}" for i in range(5)]
    assert ids(store) == seeded

    # A write that stopped half-way leaves a folder without committed files.
    os.makedirs(f"{root}/000001/changes/stream-0/_temporary/0")
    os.makedirs(f"{root}/000002/snapshot/_temporary/0")
    assert ids(store) == seeded

    # The batch runs again, twice; it writes its own folder only.
    before = sorted(os.listdir(f"{root}/000001/snapshot"))
    for _ in range(2):
        store.apply(deltas(1, document("GHSA-abcd", "02"), document("CVE-2024-0001", "03")), "stream-0")
    assert sorted(os.listdir(f"{root}/000001/snapshot")) == before
    assert os.listdir(f"{root}/000001/changes") == ["stream-0"]
    assert ids(store) == seeded + ["GHSA-abcd"]

    store.compact()
    reopened = delta_stream.VersionStore(spark, root)
    store.apply(deltas(9, document("CVE-2024-0001", "02")), "stream-1")
    assert ids(reopened) == seeded + ["GHSA-abcd"]
    latest = reopened.versions().where("cve_id = 'CVE-2024-0001'").first()
    assert '2024-05-03' in latest.json_data


STREAMS = {
    "deduplicated": (delta_stream.delta_dedup_stream, versions.DELTA_DEDUP_SQL),
    "hourly": (delta_stream.delta_hourly_volume, versions.DELTA_HOURLY_VOLUME_SQL),
    "bursts": (bursts.delivery_bursts, bursts.DELIVERY_BURSTS_SQL),
    "alerts": (None, alerts.CRITICAL_ALERTS_SQL),
}


def starter(spark, name, source, target, checkpoint, feed):
    def start():
        where = (spark, source, target, checkpoint)
        files = {"glob": "part-*.parquet", "max_files_per_trigger": 1}
        if name == "alerts":
            return alerts.critical_alerts(spark, feed, *where[1:], **files)
        return STREAMS[name][0](*where, **files)

    return start


@pytest.mark.parametrize("name", ["bursts", "alerts"])
@pytest.mark.parametrize("reverse", [False, True])
def test_watching_survives_restarts_in_any_order(spark, scratch, sf001, name, reverse):
    source = f"{scratch}/src"
    files = split_table(os.path.join(sf001, "cve_deltas.parquet"), source, 4)
    if reverse:
        for i, path in enumerate(reversed(files)):
            os.utime(path, (1_800_000_000 + i * 60, 1_800_000_000 + i * 60))
        files = list(reversed(files))
    feed = spark.read.parquet(os.path.join(sf001, "cve_feed.parquet"))
    start = starter(spark, name, source, f"{scratch}/out", f"{scratch}/ckpt", feed)
    run_in_steps(files, start)
    uncommit_last_batch(f"{scratch}/ckpt")
    got = sorted(spark_rows(start()), key=sort_key)
    assert got == sorted(duck_rows(duck(sf001), STREAMS[name][1]), key=sort_key)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_start_over_a_first_write_that_stopped(spark, scratch, sf001, name):
    source = f"{scratch}/src"
    publish(split_table(os.path.join(sf001, "cve_deltas.parquet"), source, 1))
    # A stop during the first write leaves folders without any data file.
    for folder in ("", "deliveries/", "hourly/", "raised/", "known/"):
        os.makedirs(f"{scratch}/out/{folder}_temporary/0")
    start = starter(spark, name, source, f"{scratch}/out", f"{scratch}/ckpt", spark.read.parquet(os.path.join(sf001, "cve_feed.parquet")))
    assert sorted(spark_rows(start()), key=sort_key) == sorted(duck_rows(duck(sf001), STREAMS[name][1]), key=sort_key)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_of_an_empty_feed(spark, scratch, sf001, name):
    source = f"{scratch}/src"
    os.makedirs(source)
    empty = pq.read_table(os.path.join(sf001, "cve_deltas.parquet")).slice(0, 0)
    pq.write_table(empty, f"{source}/part-000.parquet")
    feed = spark.createDataFrame([], "json_data string")
    assert starter(spark, name, source, f"{scratch}/out", f"{scratch}/ckpt", feed)().collect() == []


def test_bronze_stream_starts_over_a_first_write_that_stopped(spark, scratch, sf001):
    source, target = f"{scratch}/src", f"{scratch}/bronze"
    publish(split_table(os.path.join(sf001, "cve_feed.parquet"), source, 1))
    os.makedirs(f"{target}/_temporary/0")
    result = bronze_stream.bronze_stream_ingest(spark, source, target, f"{scratch}/ckpt", glob="part-*.parquet")
    ids = duck(sf001).execute(SILVER_TABLES_SQL + "SELECT count(DISTINCT cve_id) FROM bronze").fetchone()
    assert result.count() == ids[0] > 0


def test_bursts_join_and_end_at_the_gap(spark):
    # Deliveries made up for the test: hours after the first of January.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    hours = [("a", 0, "x"), ("a", 5, "y"), ("a", 11, "x"), ("a", 17.001, "x"), (None, 3, None), (None, 3, "z"), ("b", 3, None)]
    rows = [(i, start + dt.timedelta(hours=h), org, cve) for i, (org, h, cve) in enumerate(hours)]
    found = bursts.bursts(spark.createDataFrame(rows, bursts.DELIVERY_SCHEMA)).collect()
    hour = dt.timedelta(hours=1)
    spans = {(r.assigner_org_id, (r.first_fetched.astimezone(dt.timezone.utc) - start) / hour, r.deliveries, r.records) for r in found}
    assert spans == {("a", 0.0, 3, 2), ("a", 17.001, 1, 1), (None, 3.0, 2, 1), ("b", 3.0, 1, 0)}
