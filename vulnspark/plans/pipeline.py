"""Bronze, gate and silver as one job.

Order of work:

1. Parse the raw feed and keep one publication year (bronze rows).
2. Evaluate the load gate from the ingest audit, a single aggregate.  When a
   check fails the job raises before writing anything, so earlier tables
   stay as they were.
3. Write bronze, replacing the earlier table.
4. Read the stored bronze back and write core and affected_products.  Each
   parses only the fields it is made of, so no parsed documents are kept.
5. Count each written table from its files.

Silver reads the stored bronze, not the in-memory plan, which cuts the
lineage back to the raw feed: a lost executor during silver recomputes from
bronze files, not from the raw JSON.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vulnspark.operators.analytics import severity_counts, vendor_profile
from vulnspark.operators.bronze import DEFAULT_YEAR, bronze_records, ingest_audit
from vulnspark.operators.profile import core_profile, explode_fanout, layer_counts, silver_summary
from vulnspark.operators.quality import DEFAULT_MINIMUM, gate_checks, raise_on_failure
from vulnspark.operators.silver import silver_affected_products, silver_core
from vulnspark.sources.feed import require_document_column
from vulnspark.sources.tables import DEFAULT_FORMAT, path_scan, path_sink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Locations of the three stored layers under one target folder."""

    target: str

    @property
    def bronze(self) -> str:
        return f"{self.target}/bronze"

    @property
    def core(self) -> str:
        return f"{self.target}/silver/core"

    @property
    def affected(self) -> str:
        return f"{self.target}/silver/affected_products"


def bronze_ingest(
    feed: DataFrame,
    bronze_path: str,
    year: int = DEFAULT_YEAR,
    minimum: int = DEFAULT_MINIMUM,
    fmt: str = DEFAULT_FORMAT,
    partitions: int | None = None,
    report: Callable[[str], None] = print,
) -> dict:
    """Gate and write bronze; returns the ingest audit counts.

    The audit (rows read, rows kept, null and distinct ids among kept rows)
    is one aggregate and already holds everything the gate checks, so the
    feed is parsed once for the checks and once for the write.  Raises
    GateError, writing nothing, when a check fails.
    """
    feed = require_document_column(feed)
    audit = ingest_audit(feed, year).first().asDict()
    report(f"ingest audit: {audit}")
    raise_on_failure(gate_checks(audit["year_count"], audit["null_ids"], audit["distinct_ids"], minimum))
    path_sink(bronze_records(feed, year), bronze_path, fmt, partitions)
    log.info("bronze written to %s", bronze_path)
    return audit


def _report_profile(report: Callable[[str], None], title: str, df: DataFrame) -> None:
    """Print a small profile result (one row, or one row per label or top vendor)."""
    rows = [r.asDict() for r in df.collect()]
    report(f"{title}:")
    for row in rows:
        report("  " + ", ".join(f"{k}={v}" for k, v in row.items()))


def silver_normalize(
    spark: SparkSession,
    bronze_path: str,
    core_path: str,
    affected_path: str,
    fmt: str = DEFAULT_FORMAT,
    report: Callable[[str], None] = print,
    metric_policy: str = "first",
) -> DataFrame:
    """Write core and affected_products from stored bronze, print their profiles, return the summary."""
    bronze = path_scan(spark, bronze_path, fmt)
    path_sink(silver_core(bronze, metric_policy), core_path, fmt)
    path_sink(silver_affected_products(bronze), affected_path, fmt)
    core = path_scan(spark, core_path, fmt)
    affected = path_scan(spark, affected_path, fmt)
    _report_profile(report, "core profile", core_profile(core))
    _report_profile(report, "severity counts", severity_counts(core))
    _report_profile(report, "vendor profile", vendor_profile(affected))
    _report_profile(report, "explode fanout", explode_fanout(affected))
    return silver_summary(core, affected)


def run_pipeline(
    spark: SparkSession,
    feed: DataFrame,
    target: str,
    year: int = DEFAULT_YEAR,
    minimum: int = DEFAULT_MINIMUM,
    fmt: str = DEFAULT_FORMAT,
    report: Callable[[str], None] = print,
    metric_policy: str = "first",
) -> DataFrame:
    """Bronze, gate, core, affected_products; returns rows written per layer."""
    paths = LayerPaths(target)
    bronze_ingest(feed, paths.bronze, year, minimum, fmt, report=report)
    silver_normalize(spark, paths.bronze, paths.core, paths.affected, fmt, report=report, metric_policy=metric_policy)
    counts = layer_counts(
        path_scan(spark, paths.bronze, fmt), path_scan(spark, paths.core, fmt), path_scan(spark, paths.affected, fmt)
    )
    return counts


def stored_layers(spark: SparkSession, target: str, fmt: str = DEFAULT_FORMAT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bronze, core, affected_products) as stored by run_pipeline."""
    paths = LayerPaths(target)
    return (
        path_scan(spark, paths.bronze, fmt),
        path_scan(spark, paths.core, fmt),
        path_scan(spark, paths.affected, fmt),
    )


__all__ = ["LayerPaths", "bronze_ingest", "run_pipeline", "silver_normalize", "stored_layers"]
