"""Declared schema of a vulnerability record (CVE JSON 5 documents).

Only the fields that the jobs read are declared.  Declaring them (instead of
inferring a schema from the data) means a batch in which no document carries
some field still parses, every batch gets the same types, and the JSON parser
can skip everything else without materialising it.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE = T.DoubleType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(name, STRING) for name in names]


CVSS_V3 = T.StructType([T.StructField("baseScore", DOUBLE), T.StructField("baseSeverity", STRING)])
CVSS_V2 = T.StructType([T.StructField("baseScore", DOUBLE)])

METRIC = T.StructType(
    [
        T.StructField("cvssV3_1", CVSS_V3),
        T.StructField("cvssV3_0", CVSS_V3),
        T.StructField("cvssV2_0", CVSS_V2),
    ]
)

CHANGE = T.StructType(_strings("at", "status"))

VERSION = T.StructType(
    _strings("version", "status", "versionType", "lessThan", "lessThanOrEqual")
    + [T.StructField("changes", T.ArrayType(CHANGE))]
)

VERSIONS = T.ArrayType(VERSION)

AFFECTED_ENTRY = T.StructType(_strings("vendor", "product") + [T.StructField("versions", VERSIONS)])

DESCRIPTION = T.StructType(_strings("lang", "value"))

CVE_METADATA = T.StructType(
    _strings(
        "cveId",
        "assignerOrgId",
        "assignerShortName",
        "state",
        "dateReserved",
        "datePublished",
        "dateUpdated",
        "dateRejected",
    )
)

CNA = T.StructType(
    [
        T.StructField("descriptions", T.ArrayType(DESCRIPTION)),
        T.StructField("metrics", T.ArrayType(METRIC)),
        T.StructField("affected", T.ArrayType(AFFECTED_ENTRY)),
    ]
)

RECORD = T.StructType(
    [
        T.StructField("cveMetadata", CVE_METADATA),
        T.StructField("containers", T.StructType([T.StructField("cna", CNA)])),
    ]
)



def _record(metadata: list[str], *cna: T.StructField) -> T.StructType:
    """RECORD with only some of its fields, for jobs that need no others."""
    inner = T.StructType([T.StructField("cna", T.StructType(list(cna)))])
    return T.StructType([T.StructField("cveMetadata", T.StructType(_strings(*metadata))), T.StructField("containers", inner)])


# What the core and the affected-products table are made of.
CORE_RECORD = _record(
    ["cveId", "state", "dateReserved", "datePublished", "dateUpdated"], CNA["descriptions"], CNA["metrics"]
)
AFFECTED_RECORD = _record(["cveId", "state", "datePublished"], CNA["affected"])


def _with_vector(cvss: T.StructType) -> T.StructType:
    return T.StructType(cvss.fields + [T.StructField("vectorString", STRING)])


_THREAT_METRIC = T.StructType(
    [
        T.StructField("cvssV3_1", _with_vector(CVSS_V3)),
        T.StructField("cvssV3_0", _with_vector(CVSS_V3)),
        T.StructField("cvssV2_0", CVSS_V2),
    ]
)

_WEAKNESSES = T.StructType([T.StructField("descriptions", T.ArrayType(T.StructType(_strings("cweId"))))])

_ASSESSMENT = T.StructType(_strings("type") + [T.StructField("content", T.StructType(_strings("exploitation")))])

# What other parties add to a record.
_ENRICHMENT = T.StructType([T.StructField("metrics", T.ArrayType(T.StructType([T.StructField("other", _ASSESSMENT)])))])

# The parts of a record that tell how, and how much, it is attacked.
THREAT_RECORD = T.StructType(
    [
        T.StructField("cveMetadata", T.StructType(_strings("cveId", "datePublished", "dateUpdated"))),
        T.StructField(
            "containers",
            T.StructType(
                [
                    T.StructField(
                        "cna",
                        T.StructType(
                            [
                                T.StructField("metrics", T.ArrayType(_THREAT_METRIC)),
                                T.StructField("affected", T.ArrayType(T.StructType(_strings("vendor")))),
                                T.StructField("problemTypes", T.ArrayType(_WEAKNESSES)),
                            ]
                        ),
                    ),
                    T.StructField("adp", T.ArrayType(_ENRICHMENT)),
                ]
            ),
        ),
    ]
)

# Column layouts of the stored layers.
BRONZE_COLUMNS = ["cve_id", "state", "date_published", "json_data"]

CORE_COLUMNS = [
    "cve_id",
    "state",
    "date_published",
    "date_reserved",
    "date_updated",
    "cvss_base_score",
    "cvss_severity",
    "description",
]

AFFECTED_COLUMNS = ["cve_id", "vendor", "product", "versions"]
