"""Find passages of a benchmark in documents, also where they were edited a little.

Both sides are compared as UTF-8 with A to Z in lower case and every run of
white space as one space.  A region is any stretch of ``REGION`` bytes of a
benchmark item, or the whole item if that is shorter; a document leaks an item
when it holds one of the item's regions with at most ``EDIT_SHARE`` of its
length in edits.  So an excerpt is found wherever in the item it starts.

A region of length n that occurs with at most e edits shares at least
n + 1 - q * (e + 1) of its q-grams with the document, and they all lie on
neighbouring diagonals (the q-gram lemma).  So the q-grams that a document
shares with an item are gathered in overlapping bands of diagonals, and only
regions with enough of them in one band are verified: by counting the
differences along each diagonal and, where that doesn't decide, by an
alignment that stays near the band.

The benchmark goes to the executors in blocks of at most ``BLOCK_BYTES``;
the documents are read once for each block and never shuffled.  Null and empty
texts leak nothing; items under ``LEAST_ITEM`` characters are no passages and
match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.tables import free_name
from vulnspark.llm.words import IS_SPACE, LOWER, mix, pieces

Q = 12
REGION = 100
EDIT_SHARE = 0.05
LEAST_ITEM = 32
BLOCK_BYTES = 4 << 20
TOGETHER = 4096
"""Regions of an item that are verified together."""
_TABLE_BITS = 22


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces, and where they start now."""
    space = IS_SPACE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    heads = offsets[:-1]
    kept[heads[heads < len(data)]] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    return np.where(space, np.uint8(32), LOWER[data])[kept], places[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q bytes from each position on."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    count = len(data) - Q + 1
    return mix(mix(eight[:count]) + eight[Q - 8 : Q - 8 + count])


def edits(item: np.ndarray, starts: np.ndarray, length: int, text: np.ndarray, first: int, width: int, budget: int) -> np.ndarray:
    """Least edits that turn the region from each of ``starts`` into a part of ``text``.

    Only alignments on the ``width`` diagonals from ``first`` on count; a
    diagonal is a position of the text less one of the item.  If a region
    occurs unchanged, the others' numbers may be too high, but not over
    ``budget`` if the least is not.
    """
    own = starts - starts[0]
    letters = item[starts[0] : starts[-1] + length]
    lane = np.arange(width)[:, None]
    at = starts[0] + first + lane + np.arange(len(letters))
    inside = (at >= 0) & (at < len(text))
    differs = ~inside | (text[np.clip(at, 0, len(text) - 1)] != letters)
    total = np.concatenate([np.zeros((width, 1), np.int32), np.cumsum(differs, axis=1, dtype=np.int32)], axis=1)
    least = (total[:, own + length] - total[:, own]).min(axis=0)
    unsure = np.flatnonzero(least > (0 if least.min() else budget))
    if not len(unsure):
        return least
    own, far = own[unsure], length + 1
    costs = np.where(inside, differs, far).astype(np.int16)
    begin = starts[unsure] + first + lane
    lane = lane.astype(np.int16)
    row = np.where((begin >= 0) & (begin <= len(text)), 0, far).astype(np.int16)
    for i in range(length):
        moved = row + costs[:, own + i]
        np.minimum(moved[:-1], row[1:] + 1, out=moved[:-1])
        row = np.minimum.accumulate(moved - lane, axis=0) + lane  # letters that only the text has
    least[unsure] = np.minimum(least[unsure], row.min(axis=0))
    return least


@dataclass
class Index:
    """Some benchmark items and their q-grams, sorted.

    ``lengths``, ``budgets`` and ``needed`` hold the length of each item's
    regions, the edits they may have and the q-grams they must share.
    """

    ids: list[int | None]
    items: list[np.ndarray]
    lengths: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    table: np.ndarray

    def matches(self, column: pa.Array) -> list[list[dict]]:
        """For each text the items it leaks, with the regions found and the fewest edits."""
        found: list[list[dict]] = []
        for data, offsets in pieces(column):
            data, offsets = plain(data, offsets)
            held: list[dict] = [{} for _ in offsets[1:]]
            for text, item, band, places in self._bands(data, offsets):
                own = data[offsets[text] : offsets[text + 1]]
                for starts, counts in self._verified(item, places, own, band * (int(self.budgets[item]) + 1) - int(offsets[text])):
                    regions = held[text].setdefault(item, {})
                    regions.update((start, min(count, regions.get(start, count))) for start, count in zip(starts, counts))
            for items in held:
                leaks: dict = {}
                for item, regions in items.items():
                    leak = leaks.setdefault(self.ids[item], {"item": self.ids[item], "regions": 0, "edits": REGION})
                    leak["regions"] += len(regions)
                    leak["edits"] = min(leak["edits"], *regions.values())
                found.append(list(leaks.values()))
        return found

    def _verified(self, item: int, places: np.ndarray, text: np.ndarray, first: int) -> Iterator[tuple[list[int], list[int]]]:
        """Starts and edits of the regions that a text holds near a band with shared q-grams at ``places``."""
        length, budget = int(self.lengths[item]), int(self.budgets[item])
        starts = np.arange(len(self.items[item]) - length + 1)
        shared = np.searchsorted(places, starts + length - Q, "right") - np.searchsorted(places, starts)
        starts = starts[shared >= self.needed[item]]
        for some in np.split(starts, np.flatnonzero(np.diff(starts // TOGETHER)) + 1):
            if len(some):
                counts = edits(self.items[item], some, length, text, first - budget - 1, 4 * (budget + 1), budget)
                kept = counts <= budget
                if kept.any():
                    yield some[kept].tolist(), counts[kept].tolist()

    def _bands(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """text, item, band and the sorted places in the item of the q-grams shared there, if they may be enough."""
        own = grams(data)
        at = np.flatnonzero(self.table[(own >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        low, high = np.searchsorted(self.grams, own[at], "left"), np.searchsorted(self.grams, own[at], "right")
        times = high - low
        hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        text = np.searchsorted(offsets, at, "right") - 1
        item, place = self.owners[hit], self.places[hit]
        band = (at - place) // (self.budgets[item] + 1)
        # A band covers two steps of diagonals, so every run of e + 1 of them lies in one.
        keys = np.concatenate([np.stack([text, item, band]), np.stack([text, item, band - 1])], axis=1)
        order = np.lexsort(keys[::-1])
        keys, place = keys[:, order], np.tile(place, 2)[order]
        heads = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if keys.shape[1] else order
        ends = np.append(heads[1:], keys.shape[1])[: len(heads)]
        enough = ends - heads >= self.needed[keys[1, heads]]
        for head, end in zip(heads[enough].tolist(), ends[enough].tolist()):
            yield *keys[:, head].tolist(), np.sort(place[head:end])


def build_index(rows: list[tuple[int | None, str]]) -> Index:
    """Index benchmark items, given as id and text."""
    ids, items = [], []
    for item, text in rows:
        data = np.frombuffer((text or "").strip().encode(), np.uint8)
        data, _ = plain(data, np.array([0, len(data)]))
        if len(data) >= LEAST_ITEM:
            ids.append(item)
            items.append(data)
    lengths = np.array([min(len(item), REGION) for item in items], np.int64)
    budgets = (lengths * EDIT_SHARE).astype(np.int64)
    found = [grams(item) for item in items]
    values = np.concatenate([np.empty(0, np.uint64), *found])
    order = np.argsort(values, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[(values >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    return Index(
        ids=ids,
        items=items,
        lengths=lengths,
        budgets=budgets,
        needed=lengths + 1 - Q * (budgets + 1),
        grams=values[order],
        owners=np.repeat(np.arange(len(items)), list(map(len, found)))[order].astype(np.int64),
        places=np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in found)])[order].astype(np.int64),
        table=table,
    )


def indexes(benchmark: DataFrame):
    """A broadcast index for each block of the benchmark (item_id, text)."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-2 * size // BLOCK_BYTES)  # half full on average, so that chance overfills none by much
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = own.select("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(row) for row in rows]))


def leaked_items(text: Column, index) -> Column:
    """Array of item, regions and edits of the items that each text leaks."""

    @F.arrow_udf("array<struct<item: bigint, regions: int, edits: int>>")
    def leaks(column: pa.Array) -> pa.Array:
        kind = pa.struct([("item", pa.int64()), ("regions", pa.int32()), ("edits", pa.int32())])
        return pa.array(index.value.matches(column), pa.list_(kind))

    return leaks(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, regions (found) and edits (fewest of a region) of every leak.

    Items without an id are reported with a null ``item_id``.
    """
    found = documents.select("doc_id", F.lit(None).cast("bigint").alias("item_id"), F.lit(0).alias("regions"), F.lit(0).alias("edits")).where("false")
    for index in indexes(benchmark):
        leaks = documents.select("doc_id", F.explode(leaked_items(F.col("text"), index)).alias("leak"))
        found = found.union(leaks.select("doc_id", "leak.*"))
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no item, with all their columns."""
    for index in indexes(benchmark):
        name = free_name(documents, "leaks")
        documents = documents.withColumn(name, F.size(leaked_items(F.col("text"), index))).where(F.col(name) == 0).drop(name)
    return documents


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the table ``benchmark`` in the table ``documents`` of a folder."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
