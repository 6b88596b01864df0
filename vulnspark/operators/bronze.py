"""Bronze layer: raw documents -> parsed records of one publication year.

The bronze table keeps each document unchanged next to the three fields the
load is checked and filtered on.  Filtering on a timestamp range (not on
year(ts)) lets parquet statistics skip row groups when bronze is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.dates import in_utc_year, parse_timestamp
from vulnspark.functions.documents import DOC, MALFORMED, cna, metadata, parse_documents
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL, YEAR_END_SQL, YEAR_START_SQL, utc_timestamp_sql
from vulnspark.schema import RECORD

DEFAULT_YEAR = 2024

DATE_FIELDS = ["datePublished", "dateReserved", "dateUpdated"]


def parse_feed(feed: DataFrame, keep: tuple[str, ...] = (), schema: T.StructType = RECORD) -> DataFrame:
    """json_data (and `keep` columns) plus the parsed `doc`, `malformed` and publication time."""
    parsed = parse_documents(feed.select("json_data", *keep), schema=schema)
    return parsed.withColumn("date_published", parse_timestamp(metadata("datePublished")))


def bronze_from_parsed(
    parsed: DataFrame, year: int = DEFAULT_YEAR, keep_doc: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows whose publication time falls in the UTC calendar year.

    Malformed documents and null dates drop out.  With keep_doc the parsed
    record stays available to later steps of the same plan; `keep` names
    further columns to carry along.
    """
    kept = parsed.where(~F.col(MALFORMED) & in_utc_year(F.col("date_published"), year))
    columns = [
        metadata("cveId").alias("cve_id"),
        metadata("state").alias("state"),
        F.col("date_published"),
        F.col("json_data"),
    ]
    if keep_doc:
        columns.append(F.col(DOC))
    return kept.select(*columns, *keep)


def bronze_records(feed: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """cve_id, state, date_published, json_data for the records published in `year`."""
    return bronze_from_parsed(parse_feed(feed), year)


def ingest_audit(feed: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: raw_count, year_count, null_ids, distinct_ids (null counted once).

    A single aggregate; the distinct count plans as one shuffle of ids.
    """
    parsed = parse_feed(feed)
    kept = ~F.col(MALFORMED) & in_utc_year(F.col("date_published"), year)
    cve_id = F.when(kept, metadata("cveId"))
    return parsed.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(kept).alias("year_count"),
        F.count_if(kept & metadata("cveId").isNull()).alias("null_ids"),
        (F.count_distinct(cve_id) + F.max(F.when(kept & metadata("cveId").isNull(), 1).otherwise(0)))
        .cast("long")
        .alias("distinct_ids"),
    ).select(
        "raw_count",
        "year_count",
        "null_ids",
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
    )


def quarantine_reason(year: int = DEFAULT_YEAR):
    """Why a parsed row does not reach bronze; null when it does."""
    raw_date = metadata("datePublished")
    return (
        F.when(F.col(MALFORMED), "malformed")
        .when(raw_date.isNull(), "missing_date")
        .when(F.col("date_published").isNull(), "bad_date")
        .when(~in_utc_year(F.col("date_published"), year), "other_year")
    )


def feed_quarantine(feed: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every raw row that bronze drops: json_data, cve_id, reason."""
    parsed = parse_feed(feed).withColumn("reason", quarantine_reason(year))
    return parsed.where(F.col("reason").isNotNull()).select(
        "json_data", metadata("cveId").alias("cve_id"), "reason"
    )


def parse_declared_schema(feed: DataFrame) -> DataFrame:
    """Per raw row: id, state and raw date strings, nested array sizes, malformed flag."""
    parsed = parse_documents(feed.select("json_data"))
    return parsed.select(
        metadata("cveId").alias("cve_id"),
        metadata("state").alias("state"),
        metadata("datePublished").alias("date_published_raw"),
        _array_size(cna("metrics")).alias("metrics_count"),
        _array_size(cna("affected")).alias("affected_count"),
        _array_size(cna("descriptions")).alias("description_count"),
        F.col(MALFORMED).alias("malformed"),
    )


def _array_size(array):
    return F.when(array.isNotNull(), F.size(array)).cast("int")


def date_parse_audit(feed: DataFrame) -> DataFrame:
    """Per lifecycle date field: documents lacking it, unparseable, parsed.

    One pass: the three fields are counted in a single aggregate, then turned
    into rows with unpivot.
    """
    parsed = parse_documents(feed.select("json_data")).where(~F.col(MALFORMED))
    aggregates = []
    for field in DATE_FIELDS:
        raw = metadata(field)
        ts = parse_timestamp(raw)
        aggregates += [
            F.count_if(raw.isNull()).alias(f"{field}__missing"),
            F.count_if(raw.isNotNull() & ts.isNull()).alias(f"{field}__unparseable"),
            F.count_if(ts.isNotNull()).alias(f"{field}__parsed"),
        ]
    wide = parsed.agg(*aggregates)
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(field).alias("field"),
                        F.col(f"{field}__missing").alias("missing"),
                        F.col(f"{field}__unparseable").alias("unparseable"),
                        F.col(f"{field}__parsed").alias("parsed"),
                    )
                    for field in DATE_FIELDS
                ]
            )
        ).alias("r")
    )
    return rows.select("r.*")


# DuckDB statements of the raw-feed checks, over the layers of SILVER_TABLES_SQL.
INGEST_AUDIT_SQL = SILVER_TABLES_SQL + """
SELECT (SELECT count(*) FROM docs) AS raw_count,
       count(*) AS year_count,
       count(*) FILTER (WHERE cve_id IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT DISTINCT cve_id FROM bronze)) AS distinct_ids
FROM bronze
"""

FEED_QUARANTINE_SQL = SILVER_TABLES_SQL + f"""
SELECT json_data, cve_id,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN published_raw IS NULL THEN 'missing_date'
            WHEN date_published IS NULL THEN 'bad_date'
            ELSE 'other_year' END AS reason
FROM parsed
WHERE NOT ok OR date_published IS NULL
   OR date_published < {YEAR_START_SQL} OR date_published >= {YEAR_END_SQL}
"""

PARSE_DECLARED_SCHEMA_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, state, published_raw AS date_published_raw,
       CAST(CASE WHEN ok AND json_type(doc, '$.containers.cna.metrics') = 'ARRAY'
                 THEN json_array_length(doc, '$.containers.cna.metrics') END AS INTEGER) AS metrics_count,
       CAST(CASE WHEN ok AND json_type(doc, '$.containers.cna.affected') = 'ARRAY'
                 THEN json_array_length(doc, '$.containers.cna.affected') END AS INTEGER) AS affected_count,
       CAST(CASE WHEN ok AND json_type(doc, '$.containers.cna.descriptions') = 'ARRAY'
                 THEN json_array_length(doc, '$.containers.cna.descriptions') END AS INTEGER) AS description_count,
       NOT ok AS malformed
FROM parsed
"""

DATE_PARSE_AUDIT_SQL = SILVER_TABLES_SQL + f"""
, fields AS (
  SELECT f.field, json_extract_string(doc, '$.cveMetadata.' || f.field) AS raw
  FROM parsed, (VALUES ('datePublished'), ('dateReserved'), ('dateUpdated')) AS f(field)
  WHERE ok
)
SELECT field,
       count(*) FILTER (WHERE raw IS NULL) AS missing,
       count(*) FILTER (WHERE raw IS NOT NULL AND {utc_timestamp_sql('raw')} IS NULL) AS unparseable,
       count(*) FILTER (WHERE {utc_timestamp_sql('raw')} IS NOT NULL) AS parsed
FROM fields GROUP BY field
"""
