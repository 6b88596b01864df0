"""Helpers for tables that the operators of this package make on the way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.sources.workspace import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000
"""Small tables are broadcast up to this many rows (of a few numbers each)."""

FREQUENT = 1_000
"""A key with over one in this many rows is not shuffled to a single task."""


def stored(table: DataFrame) -> DataFrame:
    """The table, computed once and kept in the cluster's shared folder."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sized(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``most`` rows.

    A larger one is returned as it is, so that Spark shuffles the join.
    """
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def join_totals(rows: DataFrame, totals: DataFrame, key: str, most: int) -> DataFrame:
    """Join rows with a table of totals by key, also where one key holds most rows.

    ``totals`` has one row for each key, and in ``held`` its number of rows, which
    are ``most`` at most altogether.  So fewer than ``FREQUENT`` keys hold more than
    that fraction of them.  Those are broadcast, and their rows stay where they are;
    the others are shuffled.
    """
    often = F.col("held") * FREQUENT > most
    frequent = totals.where(often).drop("held")
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(totals.where(~often).drop("held"), key))


def same(left: DataFrame, right: DataFrame, names: dict[str, str]) -> Column:
    """Join condition on equal columns (left name to right name), nulls matching nulls."""
    return reduce(lambda a, b: a & b, (left[a].eqNullSafe(right[b]) for a, b in names.items()))
