"""Column functions: date parsing in a non-UTC session, exact rounding, bands, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vulnspark.functions.cvss import expected_severity, risk_rank, score_band
from vulnspark.functions.dates import month_label, parse_timestamp, season_label, utc_date, utc_days_between
from vulnspark.functions.numbers import half_up_mean, half_up_ratio, one_decimal_ratio_text, percentage

UTC = dt.timezone.utc


def micros(value):
    return None if value is None else int(value.replace(tzinfo=UTC).timestamp() * 1_000_000)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-07-10T08:00:00", dt.datetime(2024, 7, 10, 8, 0)),
        ("2024-07-10T08:00:00Z", dt.datetime(2024, 7, 10, 8, 0)),
        ("2024-07-10T08:00:00.123Z", dt.datetime(2024, 7, 10, 8, 0, 0, 123000)),
        ("2023-12-31T23:30:00-05:00", dt.datetime(2024, 1, 1, 4, 30)),
        ("2024-01-01T00:30:00+05:30", dt.datetime(2023, 12, 31, 19, 0)),
        ("2024-07-10", dt.datetime(2024, 7, 10)),
        (" 2024-07-10T08:00:00Z ", dt.datetime(2024, 7, 10, 8, 0)),
        ("2024-13-45T00:00:00Z", None),
        ("2024-02-30T00:00:00Z", None),
        ("24/03/2024", None),
        ("2024", None),
        ("2024-3-1", None),
        ("20240501T000000Z", None),
        ("2024-W18-3", None),
        ("", None),
        ("N/A", None),
        (None, None),
    ],
)
def test_parse_timestamp_is_utc_whatever_the_session_zone(spark, text, expected):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    got = spark.createDataFrame([(text,)], "s string").select(F.unix_micros(parse_timestamp(F.col("s")))).first()[0]
    assert got == micros(expected)


def test_calendar_parts_are_utc(spark):
    df = spark.createDataFrame([("2024-01-31T23:30:00Z", "2024-01-31T00:10:00Z")], "a string, b string")
    row = df.select(
        utc_date(parse_timestamp(F.col("a"))).alias("d"),
        utc_days_between(parse_timestamp(F.col("a")), parse_timestamp(F.col("b"))).alias("days"),
    ).first()
    assert row.d == dt.date(2024, 1, 31) and row.days == 0


@pytest.mark.parametrize(
    "n,d,expected",
    [(201, 200, 1.01), (1, 8, 0.13), (5, 8, 0.63), (1005, 1000, 1.01), (2, 3, 0.67), (0, 5, 0.0), (3, 0, None)],
)
def test_half_up_ratio_is_exact(spark, n, d, expected):
    got = spark.range(1).select(half_up_ratio(F.lit(n), F.lit(d))).first()[0]
    assert got == expected


def test_percentage_and_means(spark):
    row = spark.range(1).select(
        percentage(F.lit(6), F.lit(7)).alias("p"),
        half_up_mean(F.lit(28700), F.lit(4)).alias("m"),
        one_decimal_ratio_text(F.lit(7), F.lit(5)).alias("t1"),
        one_decimal_ratio_text(F.lit(4), F.lit(2)).alias("t2"),
        one_decimal_ratio_text(F.lit(5), F.lit(4)).alias("t3"),
        one_decimal_ratio_text(F.lit(5), F.lit(0)).alias("t4"),
    ).first()
    assert row.p == 85.71
    assert row.m == 7.18  # 7.175 rounds half-up
    assert (row.t1, row.t2, row.t3, row.t4) == ("1.4", "2.0", "1.3", None)


@pytest.mark.parametrize(
    "score,band,expected",
    [
        (10.0, "CRITICAL", "CRITICAL"), (9.0, "CRITICAL", "CRITICAL"), (8.9, "HIGH", "HIGH"), (7.0, "HIGH", "HIGH"),
        (6.9, "MEDIUM", "MEDIUM"), (4.0, "MEDIUM", "MEDIUM"), (3.9, "LOW", "LOW"), (0.1, "LOW", "LOW"),
        (0.0, None, "NONE"), (0.05, None, None), (10.5, None, None), (None, None, None),
    ],
)
def test_score_band(spark, score, band, expected):
    row = spark.createDataFrame([(score,)], "s double").select(
        score_band(F.col("s")).alias("b"), expected_severity(F.col("s")).alias("e")
    ).first()
    assert (row.b, row.e) == (band, expected)


def test_labels_and_risk_order(spark):
    df = spark.createDataFrame([(m,) for m in [1, 2, 3, 6, 9, 12, None]], "m int")
    rows = df.select(month_label(F.col("m")), season_label(F.col("m"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Jan", "Winter"), ("Feb", "Winter"), ("Mar", "Spring"), ("Jun", "Summer"),
        ("Sep", "Fall"), ("Dec", "Winter"), (None, "Fall"),
    ]
    labels = spark.createDataFrame([(s,) for s in ["LOW", "high", "CRITICAL", "NONE", "MEDIUM", "HIGH"]], "s string")
    ordered = [r.s for r in labels.orderBy(risk_rank(F.col("s")), "s").collect()]
    assert ordered == ["NONE", "high", "CRITICAL", "HIGH", "MEDIUM", "LOW"]


def test_half_up_ratio_matches_exact_fractions(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=200)

    def exact(n, d, places=2, scale=100):
        value = Fraction(scale * n, d) * 10**places
        return float((value + Fraction(1, 2)).__floor__()) / 10**places

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n long, d long")
        got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2, scale=100)).collect()]
        assert got == [exact(n, d) for n, d in rows]

    check()
