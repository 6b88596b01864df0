"""Release numbers such as 1.10.2 as texts that sort in release order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH_DIGITS = 10
"""Digits that give the length of a number; no text is longer than they can say."""


def is_release(text: Column) -> Column:
    """Groups of the digits 0 to 9, joined by single dots; null for null.

    Plain tests instead of one pattern with a repeated group, which would
    recurse once for each group of a long text.
    """
    return text.rlike(r"^[0-9.]+\z") & ~text.contains("..") & ~text.startswith(".") & ~text.endswith(".")


def release_text(release: Column) -> Column:
    """The release without leading zeros in its numbers and without zeros at its end."""
    significant = F.transform(F.split(release, "[.]"), lambda number: F.ltrim(number, F.lit("0")))
    # A number of zeros is an empty text now, so zeros at the end are dots.
    short = F.rtrim(F.array_join(significant, "."), F.lit("."))
    return F.array_join(F.transform(F.split(short, "[.]"), lambda n: F.when(n == "", "0").otherwise(n)), ".")


def release_key(text: Column) -> Column:
    """A text that sorts as releases do, number by number, whatever their sizes.

    Takes what `release_text` returns.  The key of a release is the beginning
    of the keys of its longer ones: that of 1.2 begins that of 1.2.1.
    """
    numbers = F.split(text, "[.]")
    return F.array_join(F.transform(numbers, lambda n: F.concat(F.lpad(F.length(n).cast("string"), LENGTH_DIGITS, "0"), n)), "")


def just_after(key: Column) -> Column:
    """A bound above the release with this key and below every later one."""
    return F.concat(key, F.lit("!"))
