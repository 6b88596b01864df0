"""Jobs read tables stored as folders of part files, as large tables are."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, duck, duck_rows, sort_key, spark_rows
from vulnspark.operators import analytics, versions
from vulnspark.plans import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    source = os.path.join(data_root(), "sf0.01")
    target = str(tmp_path_factory.mktemp("tables"))
    for table in ("cve_feed", "cve_deltas", "cna_registry"):
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(target, f"{table}.parquet")
        )
    return target


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.delta_dedup_stream, versions.DELTA_DEDUP_SQL),
        (jobs.delta_hourly_volume, versions.DELTA_HOURLY_VOLUME_SQL),
        (jobs.core_upsert_deltas, versions.CORE_UPSERT_DELTAS_SQL),
        (jobs.top_vendors, analytics.TOP_VENDORS_SQL),
    ],
)
def test_folder_tables_match_duckdb(spark, folder_tables, job, sql):
    got = sorted(spark_rows(job(spark, folder_tables)), key=sort_key)
    assert got == sorted(duck_rows(duck(folder_tables), sql), key=sort_key)


def test_bronze_stream_reads_a_folder(spark, folder_tables):
    streamed = jobs.bronze_stream_ingest(spark, folder_tables)
    batch = jobs.silver_core(spark, folder_tables)
    assert streamed.count() == batch.count()
