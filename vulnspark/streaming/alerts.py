"""Alerts for vulnerabilities that the change feed newly reports as critical.

Each micro-batch writes its alerts to a folder of its own, named after the
batch, so a batch that runs again after a stop replaces them.  A later batch
may bring an earlier delivery of a record; the alert that counts is the
earliest of all, so batches and their order never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.cvss import first_metric_score
from vulnspark.functions.documents import MALFORMED, cna, metadata, parse_documents
from vulnspark.operators.layers_sql import layers_sql
from vulnspark.operators.versions import ALL_VERSIONS_SQL
from vulnspark.sources.workspace import location_exists
from vulnspark.streaming.common import DELTA_SCHEMA, file_stream, run_to_completion, stream_batch_name

CRITICAL = "CRITICAL"

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("cve_id", T.StringType()),
        T.StructField("delta_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("cvss_base_score", T.DoubleType()),
        T.StructField("in_feed", T.BooleanType()),
    ]
)


def _scored(rows: DataFrame) -> DataFrame:
    """cve_id, score and whether it is critical, for rows with a document that has an id."""
    parsed = parse_documents(rows).where(~F.col(MALFORMED) & metadata("cveId").isNotNull())
    score, severity = first_metric_score(cna("metrics"))
    kept = [c for c in rows.columns if c != "json_data"]
    return parsed.select(
        *kept, metadata("cveId").alias("cve_id"), score.alias("cvss_base_score"), severity.eqNullSafe(CRITICAL).alias("critical")
    )


def known_records(feed: DataFrame) -> DataFrame:
    """Each record id of the export, and whether any of its documents is critical."""
    return _scored(feed.select("json_data")).groupBy("cve_id").agg(F.max("critical").alias("known_critical"))


def earliest(alerts: DataFrame) -> DataFrame:
    """One row per cve_id: the delivery fetched first, of several the one with the smallest id."""
    others = [c for c in alerts.columns if c not in ("cve_id", "fetched_at", "delta_id")]
    ranked = alerts.select("cve_id", F.struct("fetched_at", "delta_id", *others).alias("a"))
    return ranked.groupBy("cve_id").agg(F.min("a").alias("a")).select("cve_id", "a.*")


def critical_alerts(
    spark: SparkSession,
    feed: DataFrame,
    source_folder: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch the change feed until its available files are done; return the alerts so far.

    A record is alerted when a delivery is critical and no document of the
    export is; `in_feed` tells records that were raised from new ones.  What
    the export knows is stored on the first start, beside the alerts.
    """
    known, raised = f"{target}/known", f"{target}/raised"
    if not location_exists(spark, f"{known}/_SUCCESS"):
        known_records(feed).write.mode("overwrite").parquet(known)
    stream = file_stream(spark, source_folder, DELTA_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        critical = earliest(_scored(batch.drop("change_type")).where("critical").drop("critical"))
        fresh = critical.join(spark.read.parquet(known), "cve_id", "left").where("known_critical is null or not known_critical")
        alerts = fresh.withColumn("in_feed", F.col("known_critical").isNotNull()).select(*ALERT_SCHEMA.fieldNames())
        alerts.write.mode("overwrite").parquet(f"{raised}/{stream_batch_name(spark, checkpoint, batch_id)}")

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return read_alerts(spark, target)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that `critical_alerts` has written to `target`, one per record."""
    raised = f"{target}/raised"
    if not location_exists(spark, raised):
        return spark.createDataFrame([], ALERT_SCHEMA)
    stored = spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", True).parquet(raised)
    return earliest(stored).select(*ALERT_SCHEMA.fieldNames())


# DuckDB statement of the alerts after the whole change feed.
CRITICAL_ALERTS_SQL = layers_sql("cve_feed", ALL_VERSIONS_SQL, all_years=True) + """
, known AS (
  SELECT cve_id, coalesce(bool_or(cvss_severity = 'CRITICAL'), false) AS critical FROM core GROUP BY cve_id
), critical AS (
  SELECT json_extract_string(doc, '$.cveMetadata.cveId') AS cve_id, delta_id, fetched_at,
         coalesce(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.baseScore'),
                  json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.baseScore'),
                  json_extract_string(doc, '$.containers.cna.metrics[0].cvssV2_0.baseScore')) AS score
  FROM deliveries
  WHERE ok AND coalesce(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.baseSeverity'),
                        json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.baseSeverity')) = 'CRITICAL'
)
SELECT c.cve_id, delta_id, fetched_at, CAST(score AS DOUBLE) AS cvss_base_score, k.cve_id IS NOT NULL AS in_feed
FROM critical c LEFT JOIN known k USING (cve_id)
WHERE c.cve_id IS NOT NULL AND NOT coalesce(k.critical, false)
QUALIFY row_number() OVER (PARTITION BY c.cve_id ORDER BY fetched_at, delta_id) = 1
"""
