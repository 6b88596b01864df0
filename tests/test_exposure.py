"""Release exposure against a plain comparison of every release with every range."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from tests.conftest import data_root
from vulnspark.operators.exposure import release_exposure
from vulnspark.plans import jobs
from vulnspark.schema import VERSIONS
from vulnspark.sources.workspace import ensure_checkpoint_dir


def numbers(text):
    """A release as a tuple of ints without zeros at its end; None if it isn't one."""
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)*", text, re.ASCII):
        return None
    found = [int(n) for n in text.split(".")]
    while found and not found[-1]:
        found.pop()
    return tuple(found)


def every_release_with_every_range(rows):
    releases, elements = defaultdict(set), defaultdict(list)
    for cve_id, vendor, product, versions in rows:
        if vendor is None or product is None:
            continue
        for v in versions or []:
            changes = v["changes"] or []
            fields = [v["version"], v["lessThan"], v["lessThanOrEqual"], *(c["at"] for c in changes)]
            given = [numbers(f) for f in fields if f is not None]
            if v["versionType"] == "git" or v["version"] is None or None in given:
                continue
            releases[vendor, product].update(given)
            elements[vendor, product].append((cve_id, v, changes))
    result = {}
    for key, known in releases.items():
        for release in known:
            hit = set()
            for cve_id, v, changes in elements[key]:
                if release < numbers(v["version"]):
                    continue
                if v["lessThan"] is not None:
                    inside = release < numbers(v["lessThan"])
                elif v["lessThanOrEqual"] is not None:
                    inside = release <= numbers(v["lessThanOrEqual"])
                else:
                    inside = release == numbers(v["version"])
                turns = [(numbers(c["at"]), i, c["status"]) for i, c in enumerate(changes) if c["at"] is not None]
                reached = [t for t in turns if t[0] <= release]
                status = max(reached)[2] if reached else v["status"]
                if inside and status == "affected" and cve_id is not None:
                    hit.add(cve_id)
            result[(*key, ".".join(map(str, release)) or "0")] = len(hit)
    return result


def check(spark, affected):
    ensure_checkpoint_dir(spark)
    rows = release_exposure(affected).collect()
    found = {(r.vendor, r.product, r.release): r.cve_count for r in rows}
    assert len(found) == len(rows)
    assert found == every_release_with_every_range([tuple(r) for r in affected.select("cve_id", "vendor", "product", "versions").collect()])
    return found


def element(version, status="affected", kind=None, below=None, last=None, changes=None):
    return (version, status, kind, below, last, changes)


def table(spark, rows):
    return spark.createDataFrame(rows, f"cve_id string, vendor string, product string, versions {VERSIONS.simpleString()}")


def test_ranges_changes_and_odd_versions(spark):
    big = "9" * 40
    rows = [
        ("a", "v", "p", [element("1.2", below="1.10"), element("01.2.0"), element("3", "unaffected")]),
        ("a", "v", "p", [element("1.3", last="1.10.0"), element("1.3", last="1.10.0")]),
        ("b", "v", "p", [element("0", below=big, changes=[("1.5", "unaffected"), ("2", "affected"), ("2.0", "unaffected"), ("1.5", "affected")])]),
        ("c", "v", "p", [element("0.0", last="2", changes=[("0", "unaffected"), ("1.9", "affected")])]),
        ("d", "v", "p", [element("1", below="*"), element("1.x"), element("1..2"), element(None), element("7", kind="git"), element("8\n")]),
        ("e", "v", "p", [element("5", below="4"), element("6", last="6"), element("٣")]),
        (None, "v", "p", [element("1.2")]),
        ("f", "v", None, [element("1.2")]),
        ("f", None, "p", [element("1.2")]),
        ("f", "v", "q", None),
        ("f", "v", "r", []),
        ("g", "v", "s", [element(big, last=f"{big}.1"), element("1" + "0" * 40, changes=[(None, "unaffected")])]),
    ]
    found = check(spark, table(spark, rows))
    assert found["v", "p", "1.2"] == 2 and found["v", "p", "1.10"] == 3
    assert found["v", "s", big] == 1 and ("v", "p", "7") not in found


def test_no_rows(spark):
    assert check(spark, table(spark, [])) == {}


def test_long_texts_are_no_obstacle(spark):
    long = "1." * 50_000
    found = check(spark, table(spark, [("a", "v", "p", [element(long + "1"), element(long)])]))
    assert list(found.values()) == [1]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, name):
    ensure_checkpoint_dir(spark)
    found = check(spark, jobs.silver_affected_products(spark, os.path.join(data_root(), name)))
    assert max(found.values()) > 1
