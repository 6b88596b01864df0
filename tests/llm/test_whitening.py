"""Whitening against numpy on whole tables in memory."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from vulnspark.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows):
    """vec_id, deviation and up to four whitened values with their shares, from an eigendecomposition."""
    kept = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    fit = np.unique([x for _, x in kept], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = [k for k in np.argsort(-values)[:4] if values[k] > 1e-9 * values.max()]
    return {
        i: (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums)), [((x - sums / n) @ vectors[:, k] / np.sqrt(values[k]), values[k] / values.sum()) for k in order])
        for i, x in kept
    }


def compare(table, rows):
    found = {}
    for r in table.collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    want = expected(rows)
    assert found.keys() == want.keys()
    signs = {}
    for i, (n, deviation, parts) in want.items():
        assert sorted(found[i]) == list(range(1, len(parts) + 1))
        for k, (value, share) in enumerate(parts, 1):
            r = found[i][k]
            assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
            assert r.explained == pytest.approx(share, rel=1e-7)
            if abs(value) > 1e-3:
                assert signs.setdefault(k, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
            assert abs(r.whitened) == pytest.approx(abs(value), rel=1e-6, abs=1e-7)


def test_small_table_with_odd_rows(spark):
    chance = np.random.default_rng(3)
    vectors = (chance.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0] @ np.linalg.qr(chance.normal(size=(6, 6)))[0]).astype(np.float32)
    vectors[:, 2] = 1.5  # a dimension that never varies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    rows += [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], f"{SCHEMA}, steps int, component string")
    compare(whiten(table), rows)


def test_few_dimensions_and_vectors_of_other_length(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [3.0, 3.0])]
    compare(whiten(spark.createDataFrame([*rows, (4, [1.0]), (5, [])], SCHEMA)), rows)
    compare(whiten(spark.createDataFrame(rows[:2], SCHEMA)), rows[:2])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])] * 3])
def test_no_spread_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_components_of_very_different_spread(spark):
    # The last column varies 30,000 times less than the first.
    chance = np.random.default_rng(4)
    rows = [(i, (chance.normal(size=4) * [3e3, 10, 1, 0.1]).tolist()) for i in range(500)]
    compare(whiten(spark.createDataFrame(rows, SCHEMA)), rows)


def test_huge_numbers_have_no_exact_deviation(spark):
    found = whiten(spark.createDataFrame([(1, [1e15, 0.0]), (2, [0.0, 1.0])], SCHEMA)).collect()
    assert [r.deviation for r in found] == [None, None]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, name):
    folder = os.path.join(data_root(), name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    compare(whitened_embeddings(spark, folder), rows)
