"""The stored layers stated in DuckDB SQL, for checking the Spark jobs.

An independent statement of bronze, core and affected over a `cve_feed`
view, using DuckDB's own JSON functions and timestamp casts instead of
Spark's reader.  Query modules append a final SELECT to it and expose the
result as a constant named for what it computes.
"""

_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_HAS_ZONE = r"[T ][0-9:.]*([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$"


def utc_timestamp_sql(text: str) -> str:
    """An ISO-8601 string as a UTC TIMESTAMP, whatever the connection's TimeZone.

    Zoned strings are cast to TIMESTAMPTZ and converted to UTC; strings
    without a zone are UTC wall-clock times already.  Other shapes are null.
    """
    t = f"trim({text})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO_SHAPE}') THEN "
        f"CASE WHEN regexp_matches({t}, '{_HAS_ZONE}') THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END END"
    )


YEAR_START_SQL = "TIMESTAMP '2024-01-01 00:00:00'"
YEAR_END_SQL = "TIMESTAMP '2025-01-01 00:00:00'"


# DuckDB SQL over a `cve_feed` view that states the layers independently of
# Spark's JSON reader: `docs` (every raw row, `ok` when it is a JSON object),
# `bronze` (the 2024 rows), `core` and `affected`.  Timestamps are plain
# TIMESTAMPs in UTC, whatever the connection's TimeZone.  Query constants
# append their final SELECT to this WITH clause.
_LAYERS_TEMPLATE = """
WITH {before}docs AS (
  SELECT json_data,
         COALESCE(CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END, false) AS ok
  FROM {source}
),
parsed AS (
  SELECT json_data, ok, CASE WHEN ok THEN json_data END AS doc,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN json_data END, '$.cveMetadata.cveId') END AS cve_id,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN json_data END, '$.cveMetadata.state') END AS state,
         CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN json_data END, '$.cveMetadata.datePublished') END AS published_raw,
         CASE WHEN ok THEN {TS:json_extract_string(CASE WHEN ok THEN json_data END, '$.cveMetadata.datePublished')} END
           AS date_published
  FROM docs
),
bronze AS (
  SELECT cve_id, state, date_published, published_raw, json_data, doc
  FROM parsed
  WHERE ok{in_year}
),
core AS (
  SELECT cve_id, state, date_published,
         {TS:json_extract_string(doc, '$.cveMetadata.dateReserved')} AS date_reserved,
         {TS:json_extract_string(doc, '$.cveMetadata.dateUpdated')} AS date_updated,
         COALESCE(
           TRY_CAST(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.baseScore') AS DOUBLE),
           TRY_CAST(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.baseScore') AS DOUBLE),
           TRY_CAST(json_extract_string(doc, '$.containers.cna.metrics[0].cvssV2_0.baseScore') AS DOUBLE)
         ) AS cvss_base_score,
         COALESCE(
           json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_1.baseSeverity'),
           json_extract_string(doc, '$.containers.cna.metrics[0].cvssV3_0.baseSeverity')
         ) AS cvss_severity,
         json_extract_string(doc, '$.containers.cna.descriptions[0].value') AS description,
         json_data, doc
  FROM bronze
),
affected AS (
  SELECT cve_id, vendor, product, versions
  FROM (
    SELECT cve_id,
           json_extract_string(e, '$.vendor') AS vendor,
           json_extract_string(e, '$.product') AS product,
           json_transform(json_extract(e, '$.versions'),
             '[{"version": "VARCHAR", "status": "VARCHAR", "versionType": "VARCHAR", "lessThan": "VARCHAR",
               "lessThanOrEqual": "VARCHAR", "changes": [{"at": "VARCHAR", "status": "VARCHAR"}]}]') AS versions
    FROM bronze, unnest(json_extract(doc, '$.containers.cna.affected[*]')) AS t(e)
  ) entries
  WHERE vendor IS NOT NULL OR product IS NOT NULL
)
"""


def _expand(template: str) -> str:
    """Replace {TS:expr} with the UTC timestamp parse of expr."""
    out, rest = [], template
    while "{TS:" in rest:
        head, tail = rest.split("{TS:", 1)
        depth, i = 1, 0
        while depth:
            depth += {"{": 1, "}": -1}.get(tail[i], 0)
            i += 1
        out += [head, utc_timestamp_sql(tail[: i - 1])]
        rest = tail[i:]
    out.append(rest)
    return "".join(out)


def layers_sql(source: str = "cve_feed", before: str = "", all_years: bool = False) -> str:
    """The layer CTEs over `source` (a relation with json_data); `before` adds CTEs ahead.

    With `all_years` the layers hold every parseable document, undated ones too.
    """
    in_year = "" if all_years else f" AND date_published >= {YEAR_START_SQL} AND date_published < {YEAR_END_SQL}"
    return _expand(_LAYERS_TEMPLATE).replace("{before}", before).replace("{source}", source).replace("{in_year}", in_year)


SILVER_TABLES_SQL = layers_sql()



def pct_sql(part: str, whole: str) -> str:
    """100 * part / whole rounded half-up to 2 places, from exact integers."""
    return f"CASE WHEN ({whole}) > 0 THEN CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100 END"


def mean_sql(total: str, count: str, scale: int = 1) -> str:
    """total / (scale * count) rounded half-up to 2 places; total holds integers."""
    den = f"({scale} * ({count}))"
    return f"CASE WHEN ({count}) > 0 THEN CAST((200 * ({total}) + {den}) // (2 * {den}) AS DOUBLE) / 100 END"


def half_up_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """round(numerator / denominator, places) half-up, exact for integers of any sign (denominator > 0)."""
    scale = 10**places
    a = f"(2 * {scale} * CAST({numerator} AS HUGEINT) + CAST({denominator} AS HUGEINT))"
    b = f"(2 * CAST({denominator} AS HUGEINT))"
    floor_div = f"(CASE WHEN {a} >= 0 THEN {a} // {b} ELSE -((-{a} + {b} - 1) // {b}) END)"
    return f"CASE WHEN ({denominator}) > 0 THEN CAST({floor_div} AS DOUBLE) / {scale} END"
