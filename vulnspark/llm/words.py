"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space and the control characters
tab to carriage return; any other character, such as a no-break space, stays
inside its word.  A null text has no words.  Texts are taken from an Arrow
column in pieces of about a megabyte, so memory stays flat however many rows
a batch holds; one longer text makes one larger piece.

Words are compared by 64-bit hashes.  Two different words share a hash with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_powers = np.multiply.accumulate(np.full(256, _BASE, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> _SHIFT)) * _BASE
    return values ^ (values >> np.uint64(29))


def _power_table(length: int) -> np.ndarray:
    """Powers of the hash base, for words of up to ``length`` bytes."""
    global _powers
    if len(_powers) < length:
        _powers = np.multiply.accumulate(np.full(length, _BASE, np.uint64))
    return _powers


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the texts' UTF-8 bytes end to end and ``offsets`` where
    each text starts in it; the words of text i are numbers ``bounds[i]`` to
    ``bounds[i + 1]`` of ``starts`` (first byte in ``data``) and ``hashes``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """The hashes of each text's runs of ``width`` words, in order.

        A text with fewer words has one run, its whole word sequence; a text
        without words has none.
        """
        runs = window_hashes(self.hashes, width)
        for first, last in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            if last - first >= width:
                yield runs[first : last - width + 1]
            else:
                yield window_hashes(self.hashes[first:last], last - first)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive words."""
    count = len(hashes) - width + 1
    if count < 1 or width < 1:
        return hashes[:0]
    total = mix(hashes[:count] + np.uint64(width))
    for i in range(1, width):
        total = mix(total + hashes[i : count + i])
    return total


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of consecutive texts with about ``size`` bytes.

    Nulls count as empty texts.  Together the runs cover every row in order.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, where, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(where, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of the texts in one piece; ``lower`` lower-cases A to Z only."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    held = np.flatnonzero(inside)
    begin = np.flatnonzero(first[held])
    lengths = np.diff(np.append(begin, len(held)))
    if len(starts):
        letters = data[held]
        place = np.arange(len(held)) - np.repeat(begin, lengths)
        values = _BYTE_VALUES[LOWER[letters] if lower else letters]
        hashes = mix(np.add.reduceat(values * _power_table(int(lengths.max()))[place], begin))
    else:
        hashes = np.empty(0, np.uint64)
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, lengths, hashes)
