"""Record versions from the export and the change feed, and the current version per record.

A version is a parseable document with a non-null id, from the export
(`cve_feed`) or from a change-feed delivery (`cve_deltas`).  The current
version of a record is the greatest by:

    parsed dateUpdated (null lowest), delta over export, later fetched_at,
    greater delta_id, greater json_data.

Choosing it is a max aggregate over that ordering key, so it is associative,
commutative and idempotent: deltas can be applied in any order, in any batch
sizes, and a re-delivered or re-applied delta changes nothing.  That is what
lets the upsert jobs resume after a stop without tracking which rows they
have applied.  Partial aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.dates import in_utc_year, parse_timestamp
from vulnspark.functions.numbers import half_up_ratio
from vulnspark.functions.documents import MALFORMED, cna, metadata, parse_documents
from vulnspark.operators.layers_sql import half_up_sql, layers_sql, utc_timestamp_sql
from vulnspark.operators.silver import core_columns

# Columns of a stored version (the upsert state table).
VERSION_COLUMNS = ["cve_id", "updated", "from_delta", "fetched_at", "delta_id", "json_data"]

RANK = "__rank"


# Derived columns a stored version may carry: its silver_core row and the
# affected entries that name a vendor or a product.
PAYLOAD_COLUMNS = ["row", "entries"]


def _versions(parsed: DataFrame, from_delta: bool, payload: bool = False) -> DataFrame:
    usable = parsed.where(~F.col(MALFORMED) & metadata("cveId").isNotNull())
    columns = [
        metadata("cveId").alias("cve_id"),
        parse_timestamp(metadata("dateUpdated")).alias("updated"),
        F.lit(1 if from_delta else 0).alias("from_delta"),
        F.col("fetched_at") if from_delta else F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("delta_id") if from_delta else F.lit(None).cast("long").alias("delta_id"),
        F.col("json_data"),
    ]
    if payload:
        dated = usable.withColumn("date_published", parse_timestamp(metadata("datePublished")))
        entries = F.filter(cna("affected"), lambda e: e["vendor"].isNotNull() | e["product"].isNotNull())
        return dated.select(*columns, F.struct(*core_columns()).alias("row"), entries.alias("entries"))
    return usable.select(*columns)


def export_versions(feed: DataFrame, payload: bool = False) -> DataFrame:
    return _versions(parse_documents(feed.select("json_data")), from_delta=False, payload=payload)


def delta_versions(deltas: DataFrame, payload: bool = False) -> DataFrame:
    """Versions carried by change-feed rows; re-deliveries are left in (they are harmless)."""
    parsed = parse_documents(deltas.select("delta_id", "fetched_at", "json_data"))
    return _versions(parsed, from_delta=True, payload=payload)


def current_versions(versions: DataFrame) -> DataFrame:
    """One row per cve_id: its greatest version.

    Columns after the ordering key (json_data, then any payload) only decide
    between identical documents, whose payloads are identical too.
    """
    carried = [c for c in versions.columns if c != "cve_id"]
    ranked = versions.select("cve_id", F.struct(*[F.col(c) for c in carried]).alias(RANK))
    best = ranked.groupBy("cve_id").agg(F.max(RANK).alias(RANK))
    return best.select("cve_id", *[F.col(f"{RANK}.{c}").alias(c) for c in carried])


def core_from_payload(versions: DataFrame, year: int = 2024) -> DataFrame:
    """silver_core rows of stored versions that carry their payload, published in `year`."""
    return versions.where(in_utc_year(F.col("row.date_published"), year)).select("row.*")


def affected_from_payload(versions: DataFrame, year: int = 2024) -> DataFrame:
    """silver_affected_products rows of stored versions that carry their payload."""
    kept = versions.where(in_utc_year(F.col("row.date_published"), year))
    entries = kept.select(F.col("row.cve_id").alias("cve_id"), F.explode("entries").alias("e"))
    return entries.select(
        "cve_id", F.col("e.vendor").alias("vendor"), F.col("e.product").alias("product"), F.col("e.versions").alias("versions")
    )


def apply_versions(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """The upsert: current versions of the stored state plus incoming versions (same columns)."""
    return current_versions(state.unionByName(incoming.select(*state.columns)))


def record_version_history(feed: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per id seen in the change feed: versions, first/last fetch, in the export, latest update."""
    changed = delta_versions(deltas)
    history = changed.groupBy("cve_id").agg(
        F.count_distinct("delta_id").alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.max("updated").alias("latest_update"),
    )
    exported = export_versions(feed).select("cve_id").distinct().withColumn("in_feed", F.lit(True))
    joined = history.join(exported, "cve_id", "left")
    return joined.select(
        "cve_id",
        "versions",
        "first_fetched",
        "last_fetched",
        F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
        "latest_update",
    )


def delta_quarantine(deltas: DataFrame) -> DataFrame:
    """Change-feed rows that cannot be applied, once per delta_id, with the reason."""
    parsed = parse_documents(deltas.select("delta_id", "fetched_at", "json_data"))
    reason = F.when(F.col(MALFORMED), "malformed").when(metadata("cveId").isNull(), "missing_id")
    flagged = parsed.select("delta_id", "fetched_at", "json_data", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    # Copies share every column, so one row per delta_id is any of them.
    return flagged.dropDuplicates(["delta_id"])


# DuckDB statements of the change-feed results, over `cve_feed` and `cve_deltas` views.
DELIVERIES_SQL = """
deliveries AS (
  SELECT delta_id, timezone('UTC', fetched_at) AS fetched_at, change_type, json_data, ok,
         CASE WHEN ok THEN json_data END AS doc
  FROM (SELECT *, COALESCE(CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END, false) AS ok FROM cve_deltas)
),
"""

_UPDATED = utc_timestamp_sql("json_extract_string(doc, '$.cveMetadata.dateUpdated')")

ALL_VERSIONS_SQL = DELIVERIES_SQL + f"""
export_docs AS (
  SELECT json_data, ok, CASE WHEN ok THEN json_data END AS doc
  FROM (SELECT json_data, COALESCE(CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END, false) AS ok FROM cve_feed)
),
all_versions AS (
  SELECT json_extract_string(doc, '$.cveMetadata.cveId') AS cve_id,
         {_UPDATED} AS updated,
         0 AS from_delta, CAST(NULL AS TIMESTAMP) AS fetched_at, CAST(NULL AS BIGINT) AS delta_id, json_data
  FROM export_docs WHERE ok
  UNION ALL
  SELECT json_extract_string(doc, '$.cveMetadata.cveId'),
         {_UPDATED},
         1, fetched_at, delta_id, json_data
  FROM deliveries WHERE ok
),
"""

_CURRENT_VERSIONS = ALL_VERSIONS_SQL + """
current_versions AS (
  SELECT json_data FROM all_versions WHERE cve_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cve_id
    ORDER BY updated DESC NULLS LAST, from_delta DESC, fetched_at DESC NULLS LAST, delta_id DESC NULLS LAST,
             json_data DESC) = 1
),
"""

CORE_UPSERT_DELTAS_SQL = layers_sql("current_versions", _CURRENT_VERSIONS) + """
SELECT cve_id, state, date_published, date_reserved, date_updated, cvss_base_score, cvss_severity, description
FROM core
"""

AFFECTED_UPSERT_DELTAS_SQL = layers_sql("current_versions", _CURRENT_VERSIONS) + """
SELECT cve_id, vendor, product, versions FROM affected
"""

TOP_VENDORS_CURRENT_SQL = layers_sql("current_versions", _CURRENT_VERSIONS) + """
SELECT vendor, count(DISTINCT cve_id) AS vulnerability_count, count(*) AS affected_products_count
FROM affected WHERE vendor IS NOT NULL GROUP BY vendor
ORDER BY vulnerability_count DESC, vendor LIMIT 25
"""

RECORD_VERSION_HISTORY_SQL = "WITH " + DELIVERIES_SQL + f"""
export_ids AS (
  SELECT DISTINCT json_extract_string(doc, '$.cveMetadata.cveId') AS cve_id
  FROM (SELECT CASE WHEN COALESCE(CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END, false)
                    THEN json_data END AS doc FROM cve_feed)
  WHERE doc IS NOT NULL
),
changed AS (
  SELECT json_extract_string(doc, '$.cveMetadata.cveId') AS cve_id, delta_id, fetched_at,
         {_UPDATED} AS updated
  FROM deliveries WHERE ok
)
SELECT c.cve_id, count(DISTINCT c.delta_id) AS versions, min(c.fetched_at) AS first_fetched,
       max(c.fetched_at) AS last_fetched, bool_or(e.cve_id IS NOT NULL) AS in_feed, max(c.updated) AS latest_update
FROM changed c LEFT JOIN export_ids e ON e.cve_id = c.cve_id
WHERE c.cve_id IS NOT NULL GROUP BY c.cve_id
"""

DELTA_QUARANTINE_SQL = "WITH " + DELIVERIES_SQL + """
flagged AS (
  SELECT DISTINCT delta_id, fetched_at, json_data,
         CASE WHEN NOT ok THEN 'malformed'
              WHEN json_extract_string(doc, '$.cveMetadata.cveId') IS NULL THEN 'missing_id' END AS reason
  FROM deliveries
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

DELTA_DEDUP_SQL = "WITH " + DELIVERIES_SQL + """
unique_deliveries AS (SELECT DISTINCT delta_id, fetched_at, change_type, json_data, ok, doc FROM deliveries)
SELECT delta_id, fetched_at, change_type,
       CASE WHEN ok THEN json_extract_string(doc, '$.cveMetadata.cveId') END AS cve_id, json_data
FROM unique_deliveries
"""

DELTA_HOURLY_VOLUME_SQL = "WITH " + DELIVERIES_SQL + """
ids AS (
  SELECT delta_id, fetched_at,
         CASE WHEN ok THEN json_extract_string(doc, '$.cveMetadata.cveId') END AS cve_id
  FROM deliveries
)
SELECT date_trunc('hour', fetched_at) AS window_start, count(DISTINCT delta_id) AS deltas,
       count(DISTINCT cve_id) AS records
FROM ids GROUP BY 1
"""


def delta_lag_by_hour(deltas: DataFrame) -> DataFrame:
    """Per UTC arrival hour: distinct deliveries, and how far fetched_at trails dateUpdated.

    Deliveries whose document parses with a dateUpdated count; re-deliveries
    once.  Lags are exact microsecond differences, reported in hours rounded
    half-up to 2 places (mean and maximum).
    """
    versions_ = delta_versions(deltas).where(F.col("updated").isNotNull()).dropDuplicates(["delta_id"])
    lag = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("updated"))).alias("lag")
    rows = versions_.select(F.window("fetched_at", "1 hour").start.alias("window_start"), lag)
    hourly = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("lag").alias("__sum"), F.max("lag").alias("__max")
    )
    micros_per_hour = 3_600_000_000
    return hourly.select(
        "window_start",
        "deliveries",
        half_up_ratio(F.col("__sum"), F.col("deliveries") * F.lit(micros_per_hour)).alias("avg_lag_hours"),
        half_up_ratio(F.col("__max"), F.lit(micros_per_hour)).alias("max_lag_hours"),
    )


DELTA_LAG_BY_HOUR_SQL = "WITH " + DELIVERIES_SQL + f"""
lags AS (
  SELECT DISTINCT delta_id, fetched_at, {_UPDATED} AS updated FROM deliveries WHERE ok
),
timed AS (
  SELECT date_trunc('hour', fetched_at) AS window_start, epoch_us(fetched_at) - epoch_us(updated) AS lag
  FROM lags WHERE updated IS NOT NULL
)
SELECT window_start, count(*) AS deliveries,
       {half_up_sql('sum(lag)', 'count(*) * 3600000000')} AS avg_lag_hours,
       {half_up_sql('max(lag)', '3600000000')} AS max_lag_hours
FROM timed GROUP BY window_start
"""
