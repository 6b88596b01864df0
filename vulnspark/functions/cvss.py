"""CVSS score selection and severity bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score ranges of the CVSS v3 qualitative severity scale, highest first:
# (label, lowest score, upper bound).  CRITICAL includes 10.0 itself.
SEVERITY_BANDS = [
    ("CRITICAL", 9.0, 10.0),
    ("HIGH", 7.0, 9.0),
    ("MEDIUM", 4.0, 7.0),
    ("LOW", 0.1, 4.0),
]

# Order in which reports list the standard labels; other labels come first.
RISK_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]

# CVSS versions in order of preference: (label, metric field).
VERSION_PREFERENCE = [("3.1", "cvssV3_1"), ("3.0", "cvssV3_0"), ("2.0", "cvssV2_0")]


def first_metric_score(metrics: Column) -> tuple[Column, Column]:
    """Score and severity from the first metrics element only.

    Score: v3.1, else v3.0, else v2.0.  Severity: v3.1, else v3.0.
    """
    first = F.get(metrics, 0)
    score = F.coalesce(
        first["cvssV3_1"]["baseScore"], first["cvssV3_0"]["baseScore"], first["cvssV2_0"]["baseScore"]
    )
    severity = F.coalesce(first["cvssV3_1"]["baseSeverity"], first["cvssV3_0"]["baseSeverity"])
    return score, severity


def later_element_scored(metrics: Column) -> Column:
    """True when an element after the first carries a supported CVSS score."""
    rest = F.slice(metrics, 2, F.greatest(F.size(metrics) - 1, F.lit(0)))
    return F.exists(
        rest,
        lambda m: m["cvssV3_1"]["baseScore"].isNotNull()
        | m["cvssV3_0"]["baseScore"].isNotNull()
        | m["cvssV2_0"]["baseScore"].isNotNull(),
    )


def _has_score(field: str):
    def test(metric: Column) -> Column:
        return metric[field]["baseScore"].isNotNull()

    return test


def best_metric_score(metrics: Column) -> tuple[Column, Column, Column]:
    """(version, score, severity) of the most preferred version present anywhere.

    The lowest-index element that carries the chosen version supplies it.
    """
    picks = [(label, field, F.get(F.filter(metrics, _has_score(field)), 0)) for label, field in VERSION_PREFERENCE]
    version = F.coalesce(*[F.when(e.isNotNull(), F.lit(label)) for label, _, e in picks])
    score = F.coalesce(*[e[field]["baseScore"] for _, field, e in picks])
    # Severity comes from the chosen struct, even where it is null there;
    # CVSS 2.0 has none.
    severity = F.when(version == "3.1", picks[0][2]["cvssV3_1"]["baseSeverity"]).when(
        version == "3.0", picks[1][2]["cvssV3_0"]["baseSeverity"]
    )
    return version, score, severity


def score_band(score: Column) -> Column:
    """Severity band of a score; null for null, 0.0 or values outside 0.1..10.0."""
    band = None
    for label, low, high in SEVERITY_BANDS:
        test = (score >= low) & ((score <= high) if label == "CRITICAL" else (score < high))
        band = F.when(test, label) if band is None else band.when(test, label)
    return band


def expected_severity(score: Column) -> Column:
    """The band of a score, or NONE for exactly 0.0."""
    return F.when(score == 0.0, F.lit("NONE")).otherwise(score_band(score))


def risk_rank(label: Column) -> Column:
    """Sort key: labels outside the standard four first, then CRITICAL..LOW."""
    rank = F.when(label == RISK_ORDER[0], 1)
    for i, name in enumerate(RISK_ORDER[1:], start=2):
        rank = rank.when(label == name, i)
    return rank.otherwise(0)
