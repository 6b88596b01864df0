"""Every version of a record with the time it held, and what each version changed.

Versions come from the export and the change feed, as in `versions`.  Those of
one record with the same update time are one; the greatest by the order of
`versions` stands for them.  A version holds from its update time until that
of the next one, so a late delivery simply takes its place between others and
the order of deliveries never matters.  A version without an update time comes
first.

Versions are counted per record and update time before records are put
together, so a task holds the different versions of one record at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.dates import in_utc_year, utc_date
from vulnspark.operators.layers_sql import layers_sql
from vulnspark.operators.versions import ALL_VERSIONS_SQL, delta_versions, export_versions
from vulnspark.schema import CORE_COLUMNS
from vulnspark.sources.workspace import ensure_checkpoint_dir

HISTORY_COLUMNS = [*CORE_COLUMNS, "valid_to"]

# Fields whose changes are logged, in the order of the log; `affected` is the
# set of vendor-product pairs.
LOGGED_FIELDS = [
    "state",
    "date_published",
    "date_reserved",
    "cvss_base_score",
    "cvss_severity",
    "description",
    "affected",
]

# Characters at the start of a document, where its id, origin and dates usually are.
START_LENGTH = 300


def distinct_versions(feed: DataFrame, deltas: DataFrame, affected: bool = False) -> DataFrame:
    """One row per cve_id and update time: silver_core's columns, with `affected` if wanted.

    Copies of a delivery share its id, so only versions of the export need
    their document to decide a tie.  Its start nearly always does, so the rest
    is not shuffled; a hash stands for it.  Only where different documents of
    one id and update time start alike are they read again, to compare them as a whole.
    """
    pairs = F.array_sort(F.array_distinct(F.transform("entries", lambda e: F.struct(e["vendor"].alias("vendor"), e["product"].alias("product")))))
    carried = ["row", F.when(F.size(pairs) > 0, pairs).alias("affected")] if affected else ["row"]
    kept = ["v.row.*", *(["v.affected"] if affected else [])]
    exported = export_versions(feed, payload=True)
    versions = exported.unionByName(delta_versions(deltas, payload=True))
    is_export = F.col("from_delta") == 0
    start = F.when(is_export, F.substring("json_data", 1, START_LENGTH)).alias("start")
    digest = F.when(is_export, F.xxhash64("json_data")).alias("digest")
    ranked = versions.select(
        "cve_id",
        "updated",
        F.struct("from_delta", "fetched_at", "delta_id", start, digest, *carried).alias("v"),
        F.struct(start, F.bitwise_not(digest).alias("least")).alias("other"),
    )
    best = ranked.groupBy("cve_id", "updated").agg(F.max("v").alias("v"), F.max("other").alias("other"))
    # A delivered version has no hash and wins over the export, so it is never tied.
    tied = F.coalesce(F.col("v.digest") != F.bitwise_not("other.least"), F.lit(False)).alias("tied")
    ensure_checkpoint_dir(feed.sparkSession)
    best = best.select(*kept, tied).checkpoint()
    clear = best.where("not tied").drop("tied")
    ties = best.where("tied").select(F.col("cve_id").alias("id"), F.col("date_updated").alias("time"))
    if ties.isEmpty():
        return clear
    again = exported.join(ties, (F.col("cve_id") == F.col("id")) & F.col("updated").eqNullSafe(F.col("time")), "left_semi")
    compared = again.groupBy("cve_id", "updated").agg(F.max(F.struct("json_data", *carried)).alias("v"))
    return clear.unionByName(compared.select(*kept))


def _by_time() -> Window:
    return Window.partitionBy("cve_id").orderBy(F.asc_nulls_first("date_updated"))


def core_history(feed: DataFrame, deltas: DataFrame, year: int | None = 2024) -> DataFrame:
    """silver_core's row of every version and `valid_to`, the time when the next version replaced it.

    `valid_to` is null for the current version.  Versions published in other
    years (all are kept if `year` is None) end the time of others but have no row.
    """
    timed = distinct_versions(feed, deltas).withColumn("valid_to", F.lead("date_updated").over(_by_time()))
    return timed if year is None else timed.where(in_utc_year(F.col("date_published"), year))


def core_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The core table as it was at a moment, from a stored history."""
    at = F.lit(moment)
    begun = F.col("date_updated").isNull() | (F.col("date_updated") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CORE_COLUMNS)


def _readable(value: Column, name: str) -> Column:
    if name == "affected":
        return F.to_json(value)
    if name.startswith("date_"):
        # Local times of one epoch, so the text doesn't depend on the session's zone.
        utc = F.timestamp_add("MICROSECOND", F.unix_micros(value), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))
    return value.cast("string")


def field_changes(feed: DataFrame, deltas: DataFrame) -> DataFrame:
    """One row per version and field that differs from the version before it.

    `change` is set (from null), cleared (to null) or changed.  First versions
    have no rows; versions of all publication years count.
    """
    # The fields are one column before the window, or they would be shuffled once for each side.
    versions = distinct_versions(feed, deltas, affected=True).select("cve_id", "date_updated", F.struct(*LOGGED_FIELDS).alias("new"))
    pairs = versions.withColumn("old", F.lag("new").over(_by_time())).where(F.col("old").isNotNull())

    def entry(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        change = F.when(old.isNull(), "set").when(new.isNull(), "cleared").otherwise("changed")
        row = F.struct(
            F.lit(name).alias("field"),
            change.alias("change"),
            _readable(old, name).alias("old_value"),
            _readable(new, name).alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), row)

    changed = F.filter(F.array(*[entry(name) for name in LOGGED_FIELDS]), lambda e: e.isNotNull())
    return pairs.select("cve_id", "date_updated", F.inline(changed))


def unscored_backlog(history: DataFrame) -> DataFrame:
    """Per UTC day, the published records of a history and those of them without a score.

    A version counts on every day at whose end it holds, so it adds to the
    counts on its first day and takes away on the day that replaces it.  The
    sums per day leave one row a day to run over, whatever the number of
    records; days without a change repeat the one before.
    """
    published = F.col("state").eqNullSafe("PUBLISHED")
    unscored = published & F.col("cvss_base_score").isNull()

    def step(moment: str, sign: int) -> Column:
        return F.struct(
            utc_date(F.col(moment)).alias("day"),
            F.when(published, sign).otherwise(0).cast("long").alias("records"),
            F.when(unscored, sign).otherwise(0).cast("long").alias("unscored"),
        )

    ends = F.when(F.col("valid_to").isNotNull(), F.array(step("valid_to", -1))).otherwise(F.array())
    steps = history.select(F.inline(F.concat(F.array(step("date_updated", 1)), ends)))
    daily = steps.groupBy("day").agg(F.sum("records").alias("records"), F.sum("unscored").alias("unscored"))
    in_order = Window.orderBy(F.asc_nulls_first("day"))
    running = daily.select(
        "day",
        F.lead("day").over(in_order).alias("next"),
        *[F.sum(name).over(in_order).alias(name) for name in ("records", "unscored")],
    ).where(F.col("day").isNotNull())
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))
    return running.select(F.explode(days).alias("day"), "records", "unscored")


# DuckDB statements of the same results, over `cve_feed` and `cve_deltas` views.
_HISTORY = layers_sql("distinct_versions", ALL_VERSIONS_SQL + """
distinct_versions AS (
  SELECT json_data FROM all_versions WHERE cve_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cve_id, updated
    ORDER BY from_delta DESC, fetched_at DESC NULLS LAST, delta_id DESC NULLS LAST, json_data DESC) = 1
),
""", all_years=True) + """
, history AS (
  SELECT *, lead(date_updated) OVER (PARTITION BY cve_id ORDER BY date_updated NULLS FIRST) AS valid_to FROM core
)
"""

CORE_HISTORY_SQL = _HISTORY + """
SELECT cve_id, state, date_published, date_reserved, date_updated, cvss_base_score, cvss_severity, description, valid_to
FROM history WHERE date_published >= TIMESTAMP '2024-01-01' AND date_published < TIMESTAMP '2025-01-01'
"""

UNSCORED_BACKLOG_SQL = _HISTORY + """
, kept AS (
  SELECT state, date_updated, valid_to, cvss_base_score FROM history
  WHERE date_published >= TIMESTAMP '2024-01-01' AND date_published < TIMESTAMP '2025-01-01'
), moments AS (
  SELECT CAST(date_updated AS DATE) AS day FROM kept UNION ALL SELECT CAST(valid_to AS DATE) FROM kept
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM moments
)
SELECT day, count(k.state) AS records, count(k.state) FILTER (WHERE k.cvss_base_score IS NULL) AS unscored
FROM days LEFT JOIN kept k
  ON k.state = 'PUBLISHED' AND (k.date_updated IS NULL OR k.date_updated < day + INTERVAL 1 DAY)
     AND (k.valid_to IS NULL OR k.valid_to >= day + INTERVAL 1 DAY)
GROUP BY day
"""
