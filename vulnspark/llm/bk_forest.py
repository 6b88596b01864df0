"""BK-trees over 64-bit fingerprints, many at once.

In a BK-tree each child hangs from its parent by an edge with their Hamming
distance.  By the triangle inequality everything within a radius of a query lies
below edges whose distance differs from the query's own by at most the radius,
so only those are followed.

A forest holds one tree for each shard (a group of fingerprints).  All trees are
built together, level by level, and all queries walk down together, so small
shards cost no more than their fingerprints.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 18
"""Pairs of a query and a node that are looked at together."""


class Forest:
    """Unsigned fingerprints, shard by shard; ``new`` tells for each but the first if a shard begins with it."""

    def __init__(self, prints: np.ndarray, new: np.ndarray) -> None:
        count = len(prints)
        self.prints = prints
        begins = np.flatnonzero(np.append(True, new))
        sizes = np.diff(np.append(begins, count))
        self.root = np.repeat(begins, sizes)
        self.edge = np.zeros(count, np.int64)
        self.first = np.zeros(count, np.int64)  # place of a node's first child in ``children``
        self.degree = np.zeros(count, np.int64)
        waiting = np.setdiff1d(np.arange(count), begins, assume_unique=True)
        parent = self.root[waiting]
        placed = 0
        children = [np.empty(0, np.int64)]
        while len(waiting):
            # What waits below a node is grouped by its distance to it; the first of each group is a child.
            distance = np.bitwise_count(prints[waiting] ^ prints[parent]).astype(np.int64)
            order = np.lexsort((waiting, distance, parent))
            waiting, parent, distance = waiting[order], parent[order], distance[order]
            begins = np.append(True, (parent[1:] != parent[:-1]) | (distance[1:] != distance[:-1]))
            child = waiting[begins]
            self.edge[child] = distance[begins]
            above, first, degree = np.unique(parent[begins], return_index=True, return_counts=True)
            self.first[above], self.degree[above] = placed + first, degree
            children.append(child)
            placed += len(child)
            parent = child[np.cumsum(begins) - 1][~begins]
            waiting = waiting[~begins]
        self.children = np.concatenate(children)

    def components(self, radius: int) -> np.ndarray:
        """For each fingerprint the first one of its shard that links of at most ``radius`` bits lead to."""
        label = np.arange(len(self.prints))
        work = [(np.arange(i, min(i + SLICE, len(label))), self.root[i : i + SLICE]) for i in range(0, len(label), SLICE)]
        while work:
            query, node = work.pop()
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            connect(label, query[near], node[near])
            more = self.degree[node]
            query, distance = np.repeat(query, more), np.repeat(distance, more)
            place = np.arange(len(query)) - np.repeat(np.cumsum(more) - more, more) + np.repeat(self.first[node], more)
            child = self.children[place]
            follow = np.abs(self.edge[child] - distance) <= radius
            query, child = query[follow], child[follow]
            work += [(query[i : i + SLICE], child[i : i + SLICE]) for i in range(0, len(query), SLICE)]
        return label


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked elements the least label of their component, in place."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, above := label[label]):
            label[:] = above
