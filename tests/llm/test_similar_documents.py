"""Links between documents against all pairs (texts made up for the tests)."""

import random

import numpy as np
import pytest

from vulnspark.llm import similar_documents
from vulnspark.llm.signature_tree import SignatureTree


def invented_texts():
    """Groups of near copies, exact copies, short and empty texts."""
    dice = random.Random(5)
    texts = [None, "", " ", "one two", "ONE two", "one two three four", "one two three four"]
    for size in (2, 9, 60):
        base = [f"w{dice.randrange(500)}" for _ in range(120)]
        for _ in range(size):
            words = list(base)
            for place in dice.sample(range(len(words)), dice.randrange(4)):
                words[place] = f"w{dice.randrange(500)}"
            texts += [" ".join(words)] * dice.choice([1, 1, 1, 3])
    return texts


def brute_force(texts, width=4, least=(85, 100)):
    """Number of links and least linked place of each text."""
    words = [(text or "").lower().split() for text in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    near = [
        [j for j, b in enumerate(sets) if j != i and a and b and least[1] * len(a & b) >= least[0] * len(a | b)]
        for i, a in enumerate(sets)
    ]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min([groups[i], *(groups[j] for j in near[i])]) for i in range(len(texts))]
    return [(len(links), group) for links, group in zip(near, groups)]


@pytest.mark.parametrize("block_tokens", [similar_documents.BLOCK_TOKENS, 1500])
def test_links_match_all_pairs(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(similar_documents, "BLOCK_TOKENS", block_tokens)
    texts = invented_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = similar_documents.similar_groups(frame).orderBy("doc_id").collect()
    assert [(row.n_links, row.component_id) for row in found] == brute_force(texts)


def test_repeated_rows_link_with_each_other(spark):
    frame = spark.createDataFrame([(1, "a b c d e")] * 3 + [(None, "a b c d e"), (2, "")], "doc_id bigint, text string")
    found = sorted((row.n_links, row.component_id) for row in similar_documents.similar_groups(frame).collect())
    assert found == [(0, 2), (3, 1), (3, 1), (3, 1), (3, 1)]


@pytest.mark.parametrize("words", [40, 4_000])
def test_tree_counts_links_with_short_and_long_signatures(words):
    """Few words give each token a bit of its own, many don't."""
    dice = np.random.default_rng(words)
    sets = []
    for _ in range(40):
        base = dice.integers(0, words, 30, dtype=np.uint64)
        for _ in range(10):
            base[dice.integers(0, 30, 2)] = dice.integers(0, words, 2, dtype=np.uint64)
            sets.append(np.unique(base))
    sizes = np.array([len(own) for own in sets])
    copies, side = dice.integers(1, 4, len(sets)), dice.integers(0, 2, len(sets))
    plain = [set(own.tolist()) for own in sets]
    for sides in (side, np.full(len(sets), -1)):
        expected = np.zeros(len(sets), int)
        for i, a in enumerate(plain):
            for j, b in enumerate(plain):
                if i != j and (sides[i] != sides[j] or sides[i] < 0) and 5 * len(a & b) >= 4 * len(a | b):
                    expected[i] += copies[j]
        assert expected.any()
        assert SignatureTree(np.concatenate(sets), sizes, copies, sides, (4, 5)).links.tolist() == expected.tolist()
