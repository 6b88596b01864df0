"""Load gate: row minimum, no null id, unique ids.

Each check is a report row (check, observed, expected, passed).  Computing a
report never fails; `enforce` raises when a check did not pass.  All three
checks come from one aggregate over the load, so the gate costs one pass and
one shuffle of ids, and only three small rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.layers_sql import SILVER_TABLES_SQL

DEFAULT_MINIMUM = 30000

MIN_ROWS = "min_rows"
NOT_NULL_ID = "not_null_id"
UNIQUE_ID = "unique_id"


class GateError(RuntimeError):
    """A load failed its quality gate; nothing was written."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        details = ", ".join(f"{r['check']}: observed {r['observed']}, expected {r['expected']}" for r in failed)
        super().__init__(f"load gate failed ({details})")


def _load_counts(load: DataFrame, key: str) -> DataFrame:
    ident = F.col(key)
    return load.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ident.isNull()).alias("null_ids"),
        (F.count_distinct(ident) + F.max(F.when(ident.isNull(), 1).otherwise(0))).alias("distinct_ids"),
    ).select(
        F.col("rows"),
        F.col("null_ids"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
    )


def _report(check: str, observed, expected, passed) -> F.Column:
    return F.struct(
        F.lit(check).alias("check"),
        observed.cast("long").alias("observed"),
        expected.cast("long").alias("expected"),
        passed.alias("passed"),
    )


def gate_report(load: DataFrame, minimum: int = DEFAULT_MINIMUM, key: str = "cve_id") -> DataFrame:
    """Three report rows, from a single aggregate over the load."""
    counts = _load_counts(load, key)
    rows, nulls, distinct = F.col("rows"), F.col("null_ids"), F.col("distinct_ids")
    reports = F.array(
        _report(MIN_ROWS, rows, F.lit(minimum), rows >= minimum),
        _report(NOT_NULL_ID, nulls, F.lit(0), nulls == 0),
        _report(UNIQUE_ID, distinct, rows, distinct == rows),
    )
    return counts.select(F.inline(reports))


def check_min_rows(load: DataFrame, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    rows = load.agg(F.count(F.lit(1)).alias("n"))
    return rows.select(F.inline(F.array(_report(MIN_ROWS, F.col("n"), F.lit(minimum), F.col("n") >= minimum))))


def check_not_null(load: DataFrame, key: str = "cve_id") -> DataFrame:
    nulls = load.agg(F.count_if(F.col(key).isNull()).alias("n"))
    return nulls.select(F.inline(F.array(_report(NOT_NULL_ID, F.col("n"), F.lit(0), F.col("n") == 0))))


def check_unique(load: DataFrame, key: str = "cve_id") -> DataFrame:
    counts = _load_counts(load, key)
    distinct, rows = F.col("distinct_ids"), F.col("rows")
    return counts.select(F.inline(F.array(_report(UNIQUE_ID, distinct, rows, distinct == rows))))


def gate_checks(rows: int, null_ids: int, distinct_ids: int, minimum: int = DEFAULT_MINIMUM) -> list[dict]:
    """The three report rows from counts already computed (for example by the ingest audit)."""
    return [
        {"check": MIN_ROWS, "observed": rows, "expected": minimum, "passed": rows >= minimum},
        {"check": NOT_NULL_ID, "observed": null_ids, "expected": 0, "passed": null_ids == 0},
        {"check": UNIQUE_ID, "observed": distinct_ids, "expected": rows, "passed": distinct_ids == rows},
    ]


def raise_on_failure(checks: list[dict]) -> list[dict]:
    failed = [r for r in checks if not r["passed"]]
    if failed:
        raise GateError(failed)
    return checks


def enforce(report: DataFrame) -> list[dict]:
    """Raise GateError when any report row did not pass; return the rows otherwise."""
    return raise_on_failure([r.asDict() for r in report.collect()])


def duplicate_keys(core: DataFrame, key: str = "cve_id") -> DataFrame:
    """Ids occurring in more than one row, with their row count; null is a group."""
    return core.groupBy(key).count().where(F.col("count") > 1)


# DuckDB statements of the gate checks, over the layers of SILVER_TABLES_SQL.
CHECK_MIN_ROWS_SQL = SILVER_TABLES_SQL + """
SELECT 'min_rows' AS "check", count(*) AS observed, CAST(30000 AS BIGINT) AS expected, count(*) >= 30000 AS passed
FROM bronze
"""

CHECK_NOT_NULL_SQL = SILVER_TABLES_SQL + """
SELECT 'not_null_id' AS "check", count(*) FILTER (WHERE cve_id IS NULL) AS observed, CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE cve_id IS NULL) = 0 AS passed
FROM bronze
"""

CHECK_UNIQUE_SQL = SILVER_TABLES_SQL + """
, ids AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT cve_id FROM bronze)) AS n_ids FROM bronze)
SELECT 'unique_id' AS "check", n_ids AS observed, n_rows AS expected, n_ids = n_rows AS passed FROM ids
"""

DUPLICATE_KEYS_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, count(*) AS count FROM core GROUP BY cve_id HAVING count(*) > 1
"""
