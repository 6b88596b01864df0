"""Link similar sets with a signature tree.

Every set has a signature, a bitmap with a bit for each of its tokens that
another set has as well.  Sets are the leaves of a tree whose nodes hold the OR of the signatures below them
and the range of the set sizes.  Two nodes are compared by the largest overlap
that any two sets below them can have; if that is too small for the wanted
similarity, no pair below is looked at.  Where the signatures are long enough to
give each token a bit of its own, those of two sets tell their overlap exactly;
otherwise pairs that pass the test are compared token by token, one set with all
its candidates at once.

Sets are ordered by their least token, which similar sets mostly share, so that
nodes hold sets that are alike.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
SLICE = 2048
"""Node pairs that are expanded together."""
WORDS = 1 << 17
"""Words of the signatures that are compared together."""


def _overlaps(bitmap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits rows ``a`` and ``b`` have in common, pair by pair."""
    step = max(1, WORDS // bitmap.shape[1])
    parts = [
        np.bitwise_count(bitmap[a[i : i + step]] & bitmap[b[i : i + step]]).sum(axis=1, dtype=np.int64)
        for i in range(0, len(a), step)
    ]
    return np.concatenate([np.zeros(0, np.int64), *parts])


class SignatureTree:
    """``tokens`` holds the sorted distinct tokens of each set, end to end.

    Sets link when ``wanted[1] * intersection >= wanted[0] * union``.  Each set
    stands for ``copies`` equal ones.  Sets of the same ``side`` are not
    compared, except for those of a negative one.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, copies: np.ndarray, side: np.ndarray, wanted: tuple[int, int]) -> None:
        self.tokens, self.sizes, self.wanted = tokens, sizes.astype(np.int64), wanted
        self.copies, self.side = copies, side
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, self.ranks, times = np.unique(tokens, return_inverse=True, return_counts=True)
        self.held = np.zeros(len(distinct), bool)
        self.common = times > 1
        self.parent = np.arange(len(sizes))
        self.links = np.zeros(len(sizes), np.int64)
        """For each set, how many sets of others link with it, copies included."""
        self._traverse(np.lexsort((self.sizes, tokens[self.starts], side)))

    def components(self) -> np.ndarray:
        """For each set the number of the first set connected with it."""
        return self._roots(np.arange(len(self.parent)))

    def _roots(self, sets: np.ndarray) -> np.ndarray:
        roots = self.parent[sets]
        while (roots != self.parent[roots]).any():
            roots = self.parent[roots]
        return roots

    def _enough(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return overlap * (self.wanted[0] + self.wanted[1]) >= self.wanted[0] * total

    def _similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar to a set, by their tokens."""
        own = self.ranks[self.starts[one] : self.starts[one] + self.sizes[one]]
        sizes = self.sizes[others]
        heads = np.cumsum(sizes) - sizes
        places = np.repeat(self.starts[others] - heads, sizes) + np.arange(sizes.sum())
        self.held[own] = True
        shared = np.add.reduceat(self.held[self.ranks[places]], heads, dtype=np.int64)
        self.held[own] = False
        return self._enough(shared, sizes + len(own))

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Count the links between pairs of similar sets and connect them."""
        np.add.at(self.links, a, self.copies[b])
        np.add.at(self.links, b, self.copies[a])
        roots = np.stack([self._roots(a), self._roots(b)])
        for pair in np.unique(roots[:, roots[0] != roots[1]], axis=1).T:
            ends = self._roots(pair)
            self.parent[ends] = ends.min()

    def _signatures(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures, and for each how many of its tokens share a bit with another.

        They take no more memory than the tokens.
        """
        number = np.cumsum(self.common) - 1
        bits = 64 * max(1, min(-(-int(self.common.sum()) // 64), len(self.tokens) // len(order)))
        found, hidden = np.empty((len(order), bits // 64), np.uint64), np.empty(len(order), np.int64)
        for row, i in enumerate(order.tolist()):
            own = self.ranks[self.starts[i] : self.starts[i] + self.sizes[i]]
            own = number[own[self.common[own]]] % bits
            flags = np.zeros(bits, bool)
            flags[own] = True
            found[row] = np.packbits(flags).view(np.uint64)
            hidden[row] = len(own) - np.count_nonzero(flags)
        return found, hidden

    def _traverse(self, order: np.ndarray) -> None:
        signatures, hidden = self._signatures(order)
        exact, sizes = 64 * signatures.shape[1] >= self.common.sum(), self.sizes[order]
        levels = [(signatures, sizes, sizes, hidden, self.side[order])]
        while len(levels[-1][1]) > FANOUT:
            bitmap, low, high, extra, side = levels[-1]
            heads = np.arange(0, len(low), FANOUT)
            first, last = np.minimum.reduceat(side, heads), np.maximum.reduceat(side, heads)
            levels.append((
                np.bitwise_or.reduceat(bitmap, heads, axis=0),
                np.minimum.reduceat(low, heads),
                np.maximum.reduceat(high, heads),
                np.maximum.reduceat(extra, heads),
                np.where(first == last, first, -1),
            ))
        top = np.arange(len(levels[-1][1]))
        work = [(len(levels) - 1, *(part.ravel() for part in np.meshgrid(top, top, indexing="ij")))]
        while work:
            depth, a, b = work.pop()
            bitmap, low, high, extra, side = levels[depth]
            wanted = (a <= b if depth else a < b) & ((side[a] != side[b]) | (side[a] < 0))
            a, b = a[wanted], b[wanted]
            shared = _overlaps(bitmap, a, b)
            most = np.minimum(shared + np.minimum(extra[a], extra[b]), np.minimum(high[a], high[b]))
            possible = self._enough(most, low[a] + low[b])
            a, b = a[possible], b[possible]
            if depth == 0:
                a, b = order[a], order[b]
                if not exact:
                    by_set = np.argsort(a, kind="stable")
                    a, b = a[by_set], b[by_set]
                    ones, heads = np.unique(a, return_index=True)
                    parts = np.split(b, heads[1:]) if len(b) else []
                    similar = [self._similar(one, others) for one, others in zip(ones.tolist(), parts)]
                    similar = np.concatenate([np.zeros(0, bool), *similar])
                    a, b = a[similar], b[similar]
                self._link(a, b)
                continue
            below = len(levels[depth - 1][1])
            for k in range(0, len(a), SLICE // FANOUT):
                left = (a[k : k + SLICE // FANOUT, None] * FANOUT + np.arange(FANOUT))[:, :, None]
                right = (b[k : k + SLICE // FANOUT, None] * FANOUT + np.arange(FANOUT))[:, None, :]
                left, right = (part.ravel() for part in np.broadcast_arrays(left, right))
                there = (left < below) & (right < below)
                work.append((depth - 1, left[there], right[there]))
