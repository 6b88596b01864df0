"""Approximate aggregates for feeds too large for exact distinct counts.

Distinct counts use mergeable HyperLogLog sketches (`hll_sketch_agg`): each
task builds a sketch per group, sketches merge after the shuffle, and the
shuffle carries one small sketch per group and task instead of every
distinct value.  At small cardinalities the sketch still holds the hashed
values themselves, so small counts come out exact.  Quantiles use Spark's
Greenwald-Khanna summary (`percentile_approx`), whose rank error is bounded
by 1 / accuracy of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.documents import metadata
from vulnspark.operators.analytics import latency_population
from vulnspark.operators.silver import core_columns, with_doc

# log2 of the number of sketch buckets: relative standard error about
# 1.04 / sqrt(2 ** 14) = 0.8 %, so a 5 % bound sits six standard errors out.
SKETCH_LG_K = 14

# Rank error at most records / 1000, well inside a 1 % bound.
QUANTILE_ACCURACY = 1000


def _approx_distinct(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), SKETCH_LG_K))


def approx_distinct_vendors(affected: DataFrame) -> DataFrame:
    return affected.agg(
        _approx_distinct("vendor").cast("long").alias("distinct_vendors"), F.count(F.lit(1)).alias("rows")
    )


def approx_vendor_cve_counts(affected: DataFrame) -> DataFrame:
    named = affected.where(F.col("vendor").isNotNull())
    return named.groupBy("vendor").agg(
        _approx_distinct("cve_id").cast("long").alias("approx_cves"), F.count(F.lit(1)).alias("rows")
    )


def latency_quantiles(core: DataFrame) -> DataFrame:
    days = latency_population(core)
    q = F.percentile_approx(F.col("days"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    summary = days.agg(q.alias("q"), F.count(F.lit(1)).alias("records"))
    return summary.select(
        F.get(F.col("q"), 0).cast("int").alias("p50"),
        F.get(F.col("q"), 1).cast("int").alias("p90"),
        F.get(F.col("q"), 2).cast("int").alias("p99"),
        "records",
    )


def assigner_latency_quantiles(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of publication latency per numbering authority.

    One Greenwald-Khanna summary per authority, built per task and merged
    after the shuffle, so a hot authority is summarised in parallel.
    """
    rows = with_doc(bronze).select(metadata("assignerOrgId").alias("assigner_org_id"), *core_columns())
    q = F.percentile_approx(F.col("days"), [0.5, 0.9], QUANTILE_ACCURACY)
    per_org = latency_population(rows).groupBy("assigner_org_id").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    names = registry.select("org_id", "short_name")
    joined = per_org.join(names, per_org["assigner_org_id"] == names["org_id"], "left")
    return joined.select(
        "assigner_org_id",
        "short_name",
        "records",
        F.get(F.col("q"), 0).cast("int").alias("p50"),
        F.get(F.col("q"), 1).cast("int").alias("p90"),
    )
