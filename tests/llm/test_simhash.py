"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash

from tests.conftest import data_root
from vulnspark.llm import simhash
from vulnspark.llm.bk_forest import Forest

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The first of all elements that links of at most three bits lead to, by comparing all pairs."""
    values, label = np.array(prints, np.uint64), np.arange(len(prints))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    while True:
        least = np.where(near, label[None, :], len(label)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def check(table, rows):
    rows = sorted(rows, key=lambda r: r[0])
    prints = [plain_fingerprint(text) for _, text in rows]
    want = [(doc_id, f"{p:016x}", rows[first][0]) for (doc_id, _), p, first in zip(rows, prints, components(prints))]
    found = sorted((r.doc_id, r.fingerprint, r.component_id) for r in table.collect())
    assert found == want
    return found


def test_groups_of_near_copies(spark):
    chance = random.Random(1)
    words = [f"Wort{i}ß" for i in range(500)]
    rows, number = [], 1000
    for _ in range(60):
        text = chance.choices(words, k=chance.randint(1, 120))
        for _ in range(chance.randint(1, 6)):
            copy = list(text)
            if chance.random() < 0.7:
                copy[chance.randrange(len(copy))] = chance.choice(words)
            rows.append((number, chance.choice([" ", "\n", " \t "]).join(copy)))
            number -= 1
    rows += [(5000, None), (5001, ""), (5002, " "), (5003, "Same Text"), (5004, "same\ttext"), (-1, " \r\n")]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], f"{SCHEMA}, print int, component string")
    found = check(simhash.simhash_groups(table), rows)
    assert len({component for _, _, component in found}) < len(found) - 50


def test_no_documents(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(150_000))
    rows = [(1, text), (2, text + " more"), (3, "x" * 1_000_000)]
    check(simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)), rows)


def test_a_crowded_shard_is_searched_in_pieces(spark, monkeypatch):
    # Fingerprints that share a quarter, most of them also near to others.
    monkeypatch.setattr(simhash, "SHARD", 50)
    chance = random.Random(3)
    prints = [chance.getrandbits(47) for _ in range(300)]
    prints += [p ^ 1 << chance.randrange(47) ^ 1 << chance.randrange(47) for p in prints[:200]]
    prints = sorted(set(prints))
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    found = {row["node"]: row["component"] for row in links}
    assert [found.get(p, p) for p in prints] == [prints[i] for i in components(prints)]


def test_forest_of_dense_and_single_trees():
    chance = np.random.default_rng(7)
    sizes = [1, 1, 900, 2, 1, 400]
    groups = [chance.integers(0, 2**63, size, np.uint64) for size in sizes]
    groups[2] = np.uint64(12345) ^ np.bitwise_or.reduce(np.uint64(1) << chance.integers(0, 64, (4, 900), np.uint64))
    prints = np.concatenate(groups)
    shard = np.repeat(np.arange(len(sizes)), sizes)
    label = Forest(prints, shard[1:] != shard[:-1]).components(3)
    begin = 0
    for group in groups:
        assert (label[begin : begin + len(group)] - begin == components(group)).all()
        begin += len(group)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, name):
    folder = os.path.join(data_root(), name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    check(simhash.document_simhash_groups(spark, folder), rows)
