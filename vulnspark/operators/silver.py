"""Silver layer: bronze records -> one flat row per record, one row per affected entry.

Both tables are narrow transformations of bronze (no shuffle): bronze ids are
unique once the gate has passed, so no deduplication is needed.  Functions
accept bronze either as stored (json_data only) or with the parsed `doc`
still attached, and parse only when they must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.cvss import best_metric_score, first_metric_score, later_element_scored
from vulnspark.functions.dates import in_utc_year, parse_timestamp
from vulnspark.functions.documents import DOC, MALFORMED, cna, metadata, parse_documents
from vulnspark.operators.bronze import bronze_from_parsed, parse_feed
from vulnspark.operators.layers_sql import SILVER_TABLES_SQL
from vulnspark.schema import AFFECTED_COLUMNS, AFFECTED_RECORD, CORE_COLUMNS, CORE_RECORD, RECORD
from vulnspark.sources.workspace import ensure_checkpoint_dir


def with_doc(bronze: DataFrame, schema: T.StructType = RECORD) -> DataFrame:
    """Bronze with its parsed record, parsing json_data only when needed, and then only the fields of `schema`."""
    if DOC in bronze.columns:
        return bronze
    return parse_documents(bronze, schema=schema).drop(MALFORMED)


METRIC_POLICIES = ("first", "best")


def core_columns(metric_policy: str = "first") -> list:
    """silver_core's projection of a row that carries `doc` and `date_published`.

    metric_policy "first" scores from the first metrics element only; "best"
    takes the most preferred CVSS version found anywhere in the array.
    """
    if metric_policy not in METRIC_POLICIES:
        raise ValueError(f"metric_policy must be one of {METRIC_POLICIES}, not {metric_policy!r}")
    if metric_policy == "first":
        score, severity = first_metric_score(cna("metrics"))
    else:
        _, score, severity = best_metric_score(cna("metrics"))
    return [
        metadata("cveId").alias("cve_id"),
        metadata("state").alias("state"),
        F.col("date_published"),
        parse_timestamp(metadata("dateReserved")).alias("date_reserved"),
        parse_timestamp(metadata("dateUpdated")).alias("date_updated"),
        score.cast("double").alias("cvss_base_score"),
        severity.alias("cvss_severity"),
        F.get(cna("descriptions"), 0)["value"].alias("description"),
    ]


def silver_core(bronze: DataFrame, metric_policy: str = "first") -> DataFrame:
    """One flat row per bronze record: dates, one CVSS score and severity, first description."""
    return with_doc(bronze, CORE_RECORD).select(*core_columns(metric_policy))


def silver_affected_products(bronze: DataFrame) -> DataFrame:
    """One row per affected entry that names a vendor or a product; repeats kept."""
    exploded = with_doc(bronze, AFFECTED_RECORD).select(
        metadata("cveId").alias("cve_id"), F.explode(cna("affected")).alias("entry")
    )
    return exploded.where(F.col("entry.vendor").isNotNull() | F.col("entry.product").isNotNull()).select(
        "cve_id",
        F.col("entry.vendor").alias("vendor"),
        F.col("entry.product").alias("product"),
        F.col("entry.versions").alias("versions"),
    )


def core_and_affected_from_feed(
    feed: DataFrame, year: int = 2024, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Both silver tables straight from a raw feed.

    With `materialize`, each document is parsed once into a narrow per-record
    projection that is checkpointed to the shared checkpoint folder; both
    tables are then read from it, without `description` and `versions`, by far
    the longest fields, since Spark cannot prune a checkpoint.  Use
    it when a plan reads both tables, as a join does: otherwise each side of
    the plan scans and parses the raw documents on its own.
    """
    if not materialize:
        core, affected = (
            bronze_from_parsed(parse_feed(feed, schema=schema), year, keep_doc=True) for schema in (CORE_RECORD, AFFECTED_RECORD)
        )
        return silver_core(core), silver_affected_products(affected)
    bronze = bronze_from_parsed(parse_feed(feed), year, keep_doc=True)
    records = bronze.select(
        F.struct(*core_columns()).dropFields("description").alias("core"),
        F.transform(cna("affected"), lambda entry: entry.dropFields("versions")).alias("affected"),
    )
    records = records.checkpoint(eager=True)
    core = records.select("core.*")
    entries = records.select(F.col("core.cve_id").alias("cve_id"), F.explode("affected").alias("entry"))
    affected = entries.where(F.col("entry.vendor").isNotNull() | F.col("entry.product").isNotNull()).select(
        "cve_id",
        F.col("entry.vendor").alias("vendor"),
        F.col("entry.product").alias("product"),
    )
    return core, affected


def latest_records(
    feed: DataFrame, columns: list[Column], year: int | None = 2024, schema: T.StructType = RECORD
) -> DataFrame:
    """`columns` of the newest version of each record id, from a load that may repeat ids.

    Only records published in `year` take part, or all, also undated ones,
    if it is None.  Ordering per id: latest parsed dateUpdated (null lowest),
    then the greater json_data; identical rows are one.

    The newest version is a max aggregate over a struct that carries the
    finished columns, so partial aggregation collapses repeats before the
    shuffle and a hot id cannot overload a task.  A hash stands for the
    document there.  Only ids whose newest update time comes with different
    documents are read again, to compare the documents themselves.
    """
    parsed = parse_feed(feed, schema=schema).where(~F.col(MALFORMED) & metadata("cveId").isNotNull())
    if year is not None:
        parsed = parsed.where(in_utc_year(F.col("date_published"), year))
    versions = parsed.select(
        metadata("cveId").alias("__key"),
        parse_timestamp(metadata("dateUpdated")).alias("updated"),
        "json_data",
        F.struct(*columns).alias("row"),
    )
    digest = F.xxhash64("json_data")
    newest = versions.groupBy("__key").agg(
        F.max(F.struct("updated", digest.alias("digest"), "row")).alias("top"),
        F.max(F.struct("updated", F.bitwise_not(digest).alias("least"))).alias("other"),
    )
    ensure_checkpoint_dir(feed.sparkSession)
    newest = newest.select("__key", "top.row", (F.col("top.digest") != F.bitwise_not("other.least")).alias("tied")).checkpoint()
    clear, tied = newest.where("not tied").select("row.*"), newest.where("tied").select("__key")
    if tied.isEmpty():
        return clear
    compared = versions.join(tied, "__key", "left_semi").groupBy("__key").agg(F.max(F.struct("updated", "json_data", "row")).alias("top"))
    return clear.unionByName(compared.select("top.row.*"))


def core_dedup_latest(feed: DataFrame, year: int = 2024) -> DataFrame:
    """Core from an ungated load: one row per id, the one updated last."""
    return latest_records(feed, core_columns(), year, CORE_RECORD)


def cvss_best_metric(bronze: DataFrame) -> DataFrame:
    """Per bronze record, the CVSS score of the most preferred version anywhere in metrics."""
    version, score, severity = best_metric_score(cna("metrics"))
    return with_doc(bronze).select(
        metadata("cveId").alias("cve_id"),
        version.alias("cvss_version"),
        score.cast("double").alias("cvss_base_score"),
        severity.alias("cvss_severity"),
    )


def score_gap_reasons(bronze: DataFrame) -> DataFrame:
    """Why records lack a first-metric score, counted per reason."""
    score, _ = first_metric_score(cna("metrics"))
    metrics = cna("metrics")
    reason = (
        F.when(metrics.isNull(), "no_metrics")
        .when(F.size(metrics) == 0, "empty_metrics")
        .when(later_element_scored(metrics), "later_element_scored")
        .otherwise("no_supported_version")
    )
    unscored = with_doc(bronze).where(score.isNull())
    return unscored.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("records"))


def description_language_mix(bronze: DataFrame) -> DataFrame:
    """Language of the kept (first) description, and how often English came later."""
    descriptions = cna("descriptions")
    first_lang = F.get(descriptions, 0)["lang"]
    english_later = F.exists(
        F.slice(descriptions, 2, F.greatest(F.size(descriptions) - 1, F.lit(0))), lambda d: d["lang"] == "en"
    )
    flagged = with_doc(bronze).select(
        first_lang.alias("lang"),
        ((F.coalesce(first_lang, F.lit("")) != "en") & F.coalesce(english_later, F.lit(False))).alias("later"),
    )
    return flagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("later")).alias("english_later")
    )


def affected_version_ranges(affected: DataFrame) -> DataFrame:
    """One row per listed version or range of each affected row."""
    exploded = affected.select("cve_id", "vendor", "product", F.posexplode("versions").alias("pos", "v"))
    return exploded.select(
        "cve_id",
        "vendor",
        "product",
        F.col("pos").cast("int").alias("pos"),
        F.col("v.version").alias("version"),
        F.col("v.status").alias("status"),
        F.col("v.versionType").alias("version_type"),
        F.col("v.lessThan").alias("less_than"),
        F.col("v.lessThanOrEqual").alias("less_than_or_equal"),
        F.when(F.col("v.changes").isNotNull(), F.size("v.changes")).cast("int").alias("changes_count"),
    )


__all__ = [
    "AFFECTED_COLUMNS",
    "CORE_COLUMNS",
    "affected_version_ranges",
    "core_and_affected_from_feed",
    "core_dedup_latest",
    "cvss_best_metric",
    "description_language_mix",
    "score_gap_reasons",
    "silver_affected_products",
    "silver_core",
]


CORE_ROWS_SQL = SILVER_TABLES_SQL + """
SELECT cve_id, state, date_published, date_reserved, date_updated, cvss_base_score, cvss_severity, description
FROM core
"""

AFFECTED_ROWS_SQL = SILVER_TABLES_SQL + "SELECT cve_id, vendor, product, versions FROM affected"

BEST_METRIC_SQL = SILVER_TABLES_SQL + """
, metric_lists AS (
  SELECT cve_id, json_extract(doc, '$.containers.cna.metrics[*]') AS ms FROM bronze
), picks AS (
  SELECT cve_id,
         list_filter(ms, lambda m: json_extract_string(m, '$.cvssV3_1.baseScore') IS NOT NULL)[1] AS m31,
         list_filter(ms, lambda m: json_extract_string(m, '$.cvssV3_0.baseScore') IS NOT NULL)[1] AS m30,
         list_filter(ms, lambda m: json_extract_string(m, '$.cvssV2_0.baseScore') IS NOT NULL)[1] AS m20
  FROM metric_lists
)
SELECT cve_id,
       CASE WHEN m31 IS NOT NULL THEN '3.1' WHEN m30 IS NOT NULL THEN '3.0' WHEN m20 IS NOT NULL THEN '2.0' END
         AS cvss_version,
       CASE WHEN m31 IS NOT NULL THEN TRY_CAST(json_extract_string(m31, '$.cvssV3_1.baseScore') AS DOUBLE)
            WHEN m30 IS NOT NULL THEN TRY_CAST(json_extract_string(m30, '$.cvssV3_0.baseScore') AS DOUBLE)
            WHEN m20 IS NOT NULL THEN TRY_CAST(json_extract_string(m20, '$.cvssV2_0.baseScore') AS DOUBLE) END
         AS cvss_base_score,
       CASE WHEN m31 IS NOT NULL THEN json_extract_string(m31, '$.cvssV3_1.baseSeverity')
            WHEN m30 IS NOT NULL THEN json_extract_string(m30, '$.cvssV3_0.baseSeverity') END AS cvss_severity
FROM picks
"""

SCORE_GAP_REASONS_SQL = SILVER_TABLES_SQL + """
, shaped AS (
  SELECT cvss_base_score,
         json_extract(doc, '$.containers.cna.metrics') AS ms,
         json_extract(doc, '$.containers.cna.metrics[*]') AS items
  FROM core
)
SELECT CASE WHEN ms IS NULL OR json_type(ms) = 'NULL' THEN 'no_metrics'
            WHEN len(items) = 0 THEN 'empty_metrics'
            WHEN len(list_filter(items[2:], lambda m: json_extract_string(m, '$.cvssV3_1.baseScore') IS NOT NULL
                                             OR json_extract_string(m, '$.cvssV3_0.baseScore') IS NOT NULL
                                             OR json_extract_string(m, '$.cvssV2_0.baseScore') IS NOT NULL)) > 0
              THEN 'later_element_scored'
            ELSE 'no_supported_version' END AS reason,
       count(*) AS records
FROM shaped WHERE cvss_base_score IS NULL GROUP BY reason
"""

DESCRIPTION_LANGUAGE_MIX_SQL = SILVER_TABLES_SQL + """
, langs AS (
  SELECT json_extract_string(doc, '$.containers.cna.descriptions[0].lang') AS lang,
         list_transform(json_extract(doc, '$.containers.cna.descriptions[*]'),
                        lambda d: json_extract_string(d, '$.lang')) AS all_langs
  FROM bronze
)
SELECT lang,
       count(*) AS records,
       count(*) FILTER (WHERE lang IS DISTINCT FROM 'en' AND list_contains(all_langs[2:], 'en')) AS english_later
FROM langs GROUP BY lang
"""

CORE_DEDUP_LATEST_SQL = SILVER_TABLES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY date_updated DESC NULLS LAST, json_data DESC) AS rn
  FROM core WHERE cve_id IS NOT NULL
)
SELECT cve_id, state, date_published, date_reserved, date_updated, cvss_base_score, cvss_severity, description
FROM ranked WHERE rn = 1
"""


def cvss_version_mix(bronze: DataFrame) -> DataFrame:
    """Records per CVSS version under both score policies: first element only, and best anywhere.

    Shows how often first-element scoring settles for an older version (or
    for none) when a preferred one is present later in the array.
    """
    metrics = cna("metrics")
    first = F.get(metrics, 0)
    first_version = (
        F.when(first["cvssV3_1"]["baseScore"].isNotNull(), "3.1")
        .when(first["cvssV3_0"]["baseScore"].isNotNull(), "3.0")
        .when(first["cvssV2_0"]["baseScore"].isNotNull(), "2.0")
    )
    best_version, _, _ = best_metric_score(metrics)
    both = with_doc(bronze).select(first_version.alias("first"), best_version.alias("best"))
    per_policy = both.select(
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("metric_policy"), F.col("first").alias("cvss_version")),
                F.struct(F.lit("best").alias("metric_policy"), F.col("best").alias("cvss_version")),
            )
        )
    )
    return per_policy.groupBy("metric_policy", "cvss_version").agg(F.count(F.lit(1)).alias("records"))


CVSS_VERSION_MIX_SQL = SILVER_TABLES_SQL + """
, versions AS (
  SELECT CASE WHEN json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.baseScore') IS NOT NULL THEN '3.1'
              WHEN json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.baseScore') IS NOT NULL THEN '3.0'
              WHEN json_extract_string(doc, '$.containers.cna.metrics[0].cvssV2_0.baseScore') IS NOT NULL THEN '2.0'
         END AS first_version,
         json_extract(doc, '$.containers.cna.metrics[*]') AS ms
  FROM bronze
), best AS (
  SELECT first_version,
         CASE WHEN len(list_filter(ms, lambda m: json_extract_string(m, '$.cvssV3_1.baseScore') IS NOT NULL)) > 0 THEN '3.1'
              WHEN len(list_filter(ms, lambda m: json_extract_string(m, '$.cvssV3_0.baseScore') IS NOT NULL)) > 0 THEN '3.0'
              WHEN len(list_filter(ms, lambda m: json_extract_string(m, '$.cvssV2_0.baseScore') IS NOT NULL)) > 0 THEN '2.0'
         END AS best_version
  FROM versions
)
SELECT 'first' AS metric_policy, first_version AS cvss_version, count(*) AS records FROM best GROUP BY 2
UNION ALL
SELECT 'best', best_version, count(*) FROM best GROUP BY 2
"""


def version_ranges_per_product(affected: DataFrame) -> DataFrame:
    """Per (vendor, product): affected records, listed version entries and distinct ranges.

    A range is the (version, lessThan, lessThanOrEqual, versionType, status)
    of one versions element; entries without a versions list add nothing.
    """
    ranges = affected.select("cve_id", "vendor", "product", F.explode("versions").alias("v"))
    keyed = ranges.select(
        "cve_id",
        "vendor",
        "product",
        F.struct("v.version", "v.lessThan", "v.lessThanOrEqual", "v.versionType", "v.status").alias("range"),
    )
    return keyed.groupBy("vendor", "product").agg(
        F.count_distinct("cve_id").alias("cves"),
        F.count(F.lit(1)).alias("version_entries"),
        F.count_distinct("range").alias("distinct_ranges"),
    )

VERSION_RANGES_PER_PRODUCT_SQL = SILVER_TABLES_SQL + """
, ranges AS (
  SELECT a.cve_id, a.vendor, a.product, v.version, v.lessThan, v.lessThanOrEqual, v.versionType, v.status
  FROM affected a, unnest(a.versions) AS t(v)
)
SELECT vendor, product, count(DISTINCT cve_id) AS cves, count(*) AS version_entries,
       count(DISTINCT (version, lessThan, lessThanOrEqual, versionType, status)) AS distinct_ranges
FROM ranges GROUP BY vendor, product
"""
