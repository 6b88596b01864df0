"""Vendor rankings on small tables made up for the tests."""

from __future__ import annotations

import os

from tests.conftest import data_root
from vulnspark.operators import vendors
from vulnspark.plans import jobs


def test_alias_ranking_merges_spellings(spark):
    rows = [("1", "Acme"), ("1", "acme "), ("2", "acme\n"), ("3", "Globex"), ("4", "Globex"), ("4", "Globex"), ("5", "ACME"), ("6", None)]
    found = vendors.vendor_alias_ranking(spark.createDataFrame(rows, "cve_id string, vendor string")).collect()
    assert [tuple(r) for r in found] == [
        (1, "acme", 3, 4, 4, "ACME", 2, 1),
        (2, "globex", 2, 3, 1, "Globex", 1, 2),
    ]


def test_alias_ranking_places_agree_with_the_exact_ranking(spark):
    folder = os.path.join(data_root(), "sf0.001")
    exact = [r.vendor for r in jobs.top_vendors(spark, folder).collect()]
    for row in jobs.vendor_alias_ranking(spark, folder).collect():
        if row.exact_position <= len(exact):
            assert exact[row.exact_position - 1] == row.exact_vendor
