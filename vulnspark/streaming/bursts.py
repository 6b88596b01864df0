"""Bursts of deliveries in the change feed, per numbering authority.

A burst is a longest run of one authority's deliveries without a pause longer
than `gap`.  Deliveries may arrive at any time and join two bursts into one, so
no watermark closes a burst: the stream keeps a narrow row per delivery, and
bursts are read from these rows.

Deliveries in one time slot as long as the gap always belong together, so
each authority's deliveries are first added up per slot.  What is then put in
order is one row per authority and slot, however many deliveries there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.documents import metadata, parse_documents
from vulnspark.operators.versions import DELIVERIES_SQL
from vulnspark.streaming.common import DELTA_SCHEMA, file_stream, run_to_completion
from vulnspark.streaming.deltas import read_deliveries, store_deliveries

GAP = dt.timedelta(hours=6)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delta_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("assigner_org_id", T.StringType()),
        T.StructField("cve_id", T.StringType()),
    ]
)


def _with_authority(deltas: DataFrame) -> DataFrame:
    return parse_documents(deltas).select(
        "delta_id", "fetched_at", metadata("assignerOrgId").alias("assigner_org_id"), metadata("cveId").alias("cve_id")
    )


def bursts(deliveries: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """assigner_org_id, first_fetched, last_fetched, deliveries and distinct records of each burst.

    `deliveries` holds each delivery once, in the columns of DELIVERY_SCHEMA.
    Those without an authority share the authority null.
    """
    length = gap // dt.timedelta(microseconds=1)
    micros = F.unix_micros("fetched_at")
    slotted = deliveries.withColumn("slot", micros - F.pmod(micros, F.lit(length)))
    slots = slotted.groupBy("assigner_org_id", "slot").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("deliveries")
    )
    in_order = Window.partitionBy("assigner_org_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > length), F.col("first"))
    placed = slots.withColumn("begins", begins).withColumn("first_fetched", F.last("begins", ignorenulls=True).over(in_order))
    runs = placed.groupBy("assigner_org_id", "first_fetched").agg(
        F.max("last").alias("last_fetched"), F.sum("deliveries").alias("deliveries")
    )
    # Records may be delivered in several slots of a burst and count once.
    place = placed.select(F.col("assigner_org_id").alias("org"), F.col("slot").alias("of_slot"), "first_fetched")
    named = slotted.where(F.col("cve_id").isNotNull()).select("assigner_org_id", "slot", "cve_id").distinct()
    same_slot = named["assigner_org_id"].eqNullSafe(place["org"]) & (named["slot"] == place["of_slot"])
    records = named.join(place, same_slot).groupBy("org", F.col("first_fetched").alias("began")).agg(F.count_distinct("cve_id").alias("records"))
    same_run = runs["assigner_org_id"].eqNullSafe(records["org"]) & (runs["first_fetched"] == records["began"])
    return runs.join(records, same_run, "left").select(
        "assigner_org_id", "first_fetched", "last_fetched", "deliveries", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def delivery_bursts(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    gap: dt.timedelta = GAP,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store the deliveries of the change feed's available files; return the bursts so far."""
    stream = file_stream(spark, source_folder, DELTA_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, target, DELIVERY_SCHEMA, _with_authority)

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return bursts(read_deliveries(spark, target, DELIVERY_SCHEMA), gap)


# DuckDB statement of the bursts of the whole change feed, with gaps of six hours.
DELIVERY_BURSTS_SQL = "WITH " + DELIVERIES_SQL + """
once AS (
  SELECT DISTINCT delta_id, fetched_at, json_extract_string(doc, '$.cveMetadata.assignerOrgId') AS org,
         json_extract_string(doc, '$.cveMetadata.cveId') AS cve_id
  FROM deliveries
), paused AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 6 HOUR, true) AS begins
  FROM once WINDOW w AS (PARTITION BY org ORDER BY fetched_at, delta_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY org ORDER BY fetched_at, delta_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM paused
)
SELECT org AS assigner_org_id, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(*) AS deliveries,
       count(DISTINCT cve_id) AS records
FROM numbered GROUP BY org, burst
"""
