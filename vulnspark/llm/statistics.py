"""Counts that describe the form of a text, whatever its language.

``text_statistics`` is a column function: it sends only the text to Python
and leaves the other columns of the table where they are.  A null text has
all counts zero, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.llm.words import IS_SPACE, Words, find_words, pieces, window_hashes

REPEAT_WIDTH = 5
"""A word run of this many words that a text holds twice counts as repeated."""


def _letters(pattern: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(pattern.encode())] = True
    return table


UPPER = _letters("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SYMBOLS = _letters("#*$%&|<>")
MARKS = _letters("!?")
STOPS = _letters(".,;:")
BARS = _letters("|")
DIGITS = _letters("0123456789")
LINES = _letters("\n")
_BYTES = np.arange(256)
FIRST_BYTES = (_BYTES & 0xC0) != 0x80  # every character has one such byte
WORD_CHARACTERS = FIRST_BYTES & ~IS_SPACE

FIELDS = {
    "n_chars": FIRST_BYTES,
    "word_chars": WORD_CHARACTERS,
    "n_symbols": SYMBOLS,
    "n_upper": UPPER,
    "n_marks": MARKS,
    "n_stops": STOPS,
    "n_bars": BARS,
    "n_digits": DIGITS,
    "n_newlines": LINES,
    "n_wide": _BYTES >= 0xC0,
}
"""Counts of one kind of character each, by the bytes that stand for it."""

WORD_FIELDS = ["n_words", "n_distinct_words", "n_same_as_last", "n_short_words", "n_repeat_words", "n_dup_lines"]

SCHEMA = "struct<" + ", ".join(f"{name}: bigint" for name in [*FIELDS, *WORD_FIELDS]) + ">"


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each text holds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def repeated_words(runs: np.ndarray, width: int = REPEAT_WIDTH) -> int:
    """Words that lie in a run which the text holds twice or more."""
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    place = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    found = np.flatnonzero(twice[place] == runs)
    return int(np.minimum(np.diff(found), width).sum()) + width


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _word_counts(words: Words) -> Iterator[tuple[int, int, int]]:
    runs = window_hashes(words.hashes, REPEAT_WIDTH)
    for i in range(len(words.bounds) - 1):
        first, last = int(words.bounds[i]), int(words.bounds[i + 1])
        own = np.sort(words.hashes[first:last])
        distinct = int(np.count_nonzero(own[1:] != own[:-1])) + 1 if last > first else 0
        repeated = repeated_words(runs[first : last - REPEAT_WIDTH + 1]) if last - first > REPEAT_WIDTH else 0
        text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
        yield distinct, repeated, duplicate_lines(text)


def count_texts(column: pa.Array) -> pa.StructArray:
    """The statistics of each text of an Arrow column."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in [*FIELDS, *WORD_FIELDS]}
    for data, offsets in pieces(column):
        words = find_words(data, offsets)
        for name, table in FIELDS.items():
            found[name].append(per_text(table[data], offsets))
        same = np.zeros(len(words.hashes), bool)
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        same[words.bounds[:-1][words.bounds[:-1] < len(same)]] = False
        found["n_words"].append(np.diff(words.bounds))
        found["n_same_as_last"].append(per_text(same, words.bounds))
        found["n_short_words"].append(per_text(words.lengths <= 3, words.bounds))
        distinct, repeated, lines = zip(*_word_counts(words))
        found["n_distinct_words"].append(np.array(distinct))
        found["n_repeat_words"].append(np.array(repeated))
        found["n_dup_lines"].append(np.array(lines))
    arrays = [pa.array(np.concatenate(found[name]) if found[name] else [], pa.int64()) for name in found]
    return pa.StructArray.from_arrays(arrays, names=list(found))


def text_statistics(text: Column) -> Column:
    """A struct of the counts in ``FIELDS`` and ``WORD_FIELDS`` for each text."""

    @F.arrow_udf(SCHEMA)
    def statistics(column: pa.Array) -> pa.Array:
        return count_texts(column)

    return statistics(text)
