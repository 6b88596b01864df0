"""Find passwords, keys and tokens in texts, with Spark's own functions only.

Three patterns stand for the common forms: a value assigned to a telling name,
an access key id, and a long hexadecimal number.  Other secrets look like
nothing but noise, so every long unbroken string that the patterns leave is
measured as well.  A window slides over it and keeps a count for each character,
of which one changes as a character enters and one as another leaves.  The
highest Shannon entropy of any window is compared with that of random strings of
the same kinds of characters: nineteen of twenty of these reach the bound.
Strings on an allow-list, such as placeholders, alphabets, paths and names made
of words, are let through.

The work grows in proportion to a text, however long its strings are and however
many secrets it holds (their places take a little more).

A null or empty text has no secrets.  Repeated rows have the same ones each,
other columns are ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.spans import digest

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 8

# Both take whole runs, so a least length in the pattern drops the short ones.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

KINDS = ["assign", "access", "hex"]

SHORTEST, WINDOW = 20, 32
"""Fewest characters of a string that is measured, and characters in a full window."""
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Kinds of characters that a string can have, and how many characters each kind has.
KINDS_OF_CHARACTERS = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[+/_=-]": 5}
HEXADECIMAL = r"^(?:[0-9a-f-]+|[0-9A-F-]+)\z"
HEXADECIMAL_DIGITS = 16

FOUND_OF_RANDOM = 0.95
"""Share of random strings that reach the bound for their length and characters."""

_PLACEHOLDER = r"(?i:example|placeholder|changeme|your[-_]|xxxx|0123456|abcdefg)"
_RULER = r"^[-=_]"
_PLAIN = r"^(?:[a-z_-]+|[0-9_-]+)\z"
_UUID = r"^(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\z"
_NAME_PART = r"^(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]{0,8}\z"
_CAPITALISED = r"(?:^|[A-Z])[a-z]{3,}"
_PATH_PART = r"^(?:[A-Z]?[a-z0-9_-]{0,14}|[A-Z0-9_-]{0,14})\z"


def constants(numbers: list[float]) -> Column:
    return F.expr(f"array({', '.join(f'{number}D' for number in numbers)})")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    A fold that appends copies its array at each step.  Here the array is cut
    into pieces as long as their number, so that only short ones are copied.
    """

    def added(values: Column, start: Column) -> Column:
        first = F.array(start.cast("long"))
        sums = F.aggregate(values, first, lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        return F.slice(sums, 2, F.size(values))

    def cut(numbers: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.greatest(length, F.lit(1)))
        return F.transform(firsts, lambda first: F.slice(numbers, first, length))

    def joined(pieces: Column) -> Column:
        totals = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0).cast("long"), lambda a, b: a + b))
        return let(added(totals, F.lit(0)), lambda ends: F.flatten(F.transform(pieces, lambda piece, i: added(piece, F.get(ends, i) - F.get(totals, i)))))

    return let(let(numbers, cut), joined)


_PIECES = "array<struct<before: string, value: string, part: string>>"
_SPANS = "array<struct<start: int, end: int, value: string, part: string>>"


def pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern (``part`` is the text of ``group``), each with the text before it.

    The last piece has only the text after the last match.
    """
    before = F.split(text, pattern, -1)
    values, parts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    return F.arrays_zip(before, values, parts).cast(_PIECES)


def located(pieces: Column, wanted: Callable[[Column], Column] = lambda piece: F.lit(True)) -> Column:
    """The places of the wanted matches, which follow from the lengths of all pieces before them."""
    found = F.filter(pieces, lambda p: p["value"].isNotNull())
    ends = running_sums(F.transform(found, lambda p: (F.length(p["before"]) + F.length(p["value"])).cast("long")))
    zipped = F.arrays_zip(found.alias("piece"), ends.alias("end")).cast(
        "array<struct<piece: struct<before: string, value: string, part: string>, end: bigint>>"
    )
    spans = F.transform(
        F.filter(zipped, lambda z: wanted(z["piece"])),
        lambda z: F.struct(z["end"] - F.length(z["piece"]["value"]), z["end"], z["piece"]["value"], z["piece"]["part"]),
    )
    return spans.cast(_SPANS)


def blanked(pieces: Column, wanted: Callable[[Column], Column]) -> Column:
    """The text with spaces in place of the wanted matches."""

    def shown(piece: Column) -> Column:
        value = F.coalesce(piece["value"], F.lit(""))
        return F.concat(piece["before"], F.when(wanted(piece), F.repeat(F.lit(" "), F.length(value))).otherwise(value))

    return F.array_join(F.transform(pieces, shown), "")


@cache
def least_entropies(characters: int) -> list[float]:
    """For strings of SHORTEST to WINDOW characters, the entropy that random ones reach.

    Measured on random strings of so many different characters.
    """
    bounds = []
    for length in range(SHORTEST, WINDOW + 1):
        drawn = np.random.default_rng(length).integers(0, characters, (2000, length))
        counts = (drawn[:, :, None] == np.arange(characters)).sum(axis=1)
        bits = math.log2(length) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / length
        bounds.append(float(np.quantile(bits, 1 - FOUND_OF_RANDOM)))
    return bounds


def least_entropy(value: Column) -> Column:
    """The bound that fits a string's length and kinds of characters."""
    sizes = list(KINDS_OF_CHARACTERS.values())
    sets = [sum(size for i, size in enumerate(sizes) if chosen >> i & 1) for chosen in range(2 ** len(sizes))]
    bounds = [bound for size in [*sets, HEXADECIMAL_DIGITS] for bound in least_entropies(max(size, 1))]
    chosen = sum((value.rlike(kind).cast("int") * 2**i for i, kind in enumerate(KINDS_OF_CHARACTERS)), F.lit(0))
    row = F.when(value.rlike(HEXADECIMAL), len(sets)).otherwise(chosen)
    return F.get(constants(bounds), row * (WINDOW - SHORTEST + 1) + F.least(F.length(value), F.lit(WINDOW)) - SHORTEST)


FIRST_CODE, CODES, ZERO = ord("+") - 1, ord("z") - ord("+") + 1, ord("0")


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any window of a string (of all of a shorter one).

    With counts c of the characters in a window of w, it is log2(w) less the
    sum of c log2(c) divided by w.  The fold keeps that sum, and the counts as
    a text with one character for each that a string can have.  Its steps are
    the characters that enter the window, each after the one that leaves.
    """
    shares = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    growth = constants([after - before for before, after in zip(shares, shares[1:])])

    def change(state: Column, step: Column) -> Column:
        code, by = step["code"], step["by"]
        held = F.ascii(F.substr(state["held"], code, F.lit(1)))
        # Going down from a count takes away what going up to it has added.
        added = by * F.get(growth, held + step["lower"] - ZERO)
        return F.struct(
            F.overlay(state["held"], F.char(held + by), code, F.lit(1)).alias("held"),
            (state["total"] + added).alias("total"),
            # The window is full whenever a character is about to leave.
            F.when(by < 0, F.least(state["least"], state["total"])).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.lit(chr(ZERO) * CODES).alias("held"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))

    def bits(state: Column) -> Column:
        width = F.least(F.length(value), F.lit(window))
        return F.log2(width) - F.least(state["least"], state["total"]) / width

    def entering(codes: Column) -> Column:
        return F.transform(codes, lambda code: F.struct(code.alias("code"), F.lit(1).alias("by"), F.lit(0).alias("lower")))

    def steps(codes: Column) -> Column:
        leaving = F.transform(
            F.slice(codes, 1, F.greatest(F.size(codes) - window, F.lit(0))),
            lambda code: F.struct(code.alias("code"), F.lit(-1).alias("by"), F.lit(-1).alias("lower")),
        )
        following = entering(F.slice(codes, window + 1, F.size(codes)))
        turns = F.transform(F.arrays_zip(leaving.alias("out"), following.alias("in")), lambda turn: F.array(turn["out"], turn["in"]))
        return F.concat(entering(F.slice(codes, 1, window)), F.flatten(turns))

    codes = F.transform(F.split(value, ""), lambda letter: F.ascii(letter) - FIRST_CODE)
    return F.aggregate(let(codes, steps), start, change, bits)


def allowed(value: Column) -> Column:
    """Placeholders, rulers, numbers, UUIDs, paths, and names made of words.

    The words of a name are joined by dashes, in lower or upper case or with
    one capital in front, and may end in a few digits.  Without dashes, words
    that start with a capital make up most of it.
    """
    listed = value.rlike("|".join((_PLACEHOLDER, _RULER, _PLAIN, _UUID)))
    name = value.rlike("[_-]") & F.forall(F.split(value, "[_-]"), lambda part: part.rlike(_NAME_PART))
    path = value.contains("/") & F.forall(F.split(value, "/"), lambda part: part.rlike(_PATH_PART))
    others = F.length(F.regexp_replace(value, _CAPITALISED, ""))
    return listed | name | path | (10 * others <= 3 * F.length(value))


def looks_random(value: Column) -> Column:
    """The string's entropy reaches its bound, and no entry of the allow-list fits."""
    return F.when(allowed(value), False).otherwise(highest_entropy(value) >= least_entropy(value))


def secret_spans(text: Column) -> Column:
    """Array of start, rank, kind and end of the secrets in a text, by start and then kind."""
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")

    def spans(text: Column, pattern: str, rank: int, kind: str, group: int = 0, wanted=lambda piece: F.lit(True)) -> Column:
        named = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        found = let(pieces(text, pattern, group), lambda p: F.transform(located(p, wanted), named))
        return F.when(text.rlike(pattern), found).otherwise(none)

    def without(text: Column, pattern: str, group: int = 0, wanted=lambda piece: piece["value"].isNotNull()) -> Column:
        return F.when(text.rlike(pattern), let(pieces(text, pattern, group), lambda p: blanked(p, wanted))).otherwise(text)

    long_enough = lambda piece: F.length(piece["part"]) >= LEAST_ASSIGNED
    rest = let(without(text, ASSIGNED, 1, long_enough), lambda rest: let(without(rest, HEX), lambda rest: without(rest, ACCESS)))
    found = F.concat(
        spans(text, ASSIGNED, 0, "assign", 1, long_enough),
        spans(text, ACCESS, 1, "access"),
        spans(text, HEX, 2, "hex"),
        let(rest, lambda rest: spans(rest, CANDIDATE, 3, "entropy", 0, lambda piece: looks_random(piece["value"]))),
    )
    return F.array_sort(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document."""
    return documents.select("doc_id", secret_spans(F.coalesce("text", F.lit(""))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and list of the secrets in each of ``documents``."""
    return digest(find_secrets(spark.read.parquet(f"{folder}/documents.parquet")), KINDS)
