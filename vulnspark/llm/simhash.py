"""Groups of documents with nearly equal SimHash fingerprints.

A fingerprint has a bit for each bit of a 64-bit hash: it is set if more than
half of the text's word shingles (runs of three words, A to Z in lower case,
repeats counted) have it set in their hash.  Documents link when their
fingerprints differ in at most three bits; groups are the connected components.

1. Each text is read once and leaves its fingerprint; copies go on as one.
2. Fingerprints that differ in at most three bits are equal in at least one of
   their four quarters, so they are dealt to four shards, one for each quarter
   and its value.  No link is lost, and unrelated fingerprints rarely meet.
3. Every shard is a BK-tree, in which its members are looked up.  A shard with
   more than ``SHARD`` members is cut into trees of that size, and each tree is
   sent to all the shard's pieces.

A task returns the links that connect what it has seen, never all pairs.

A null text, like one without words, has the fingerprint zero and links with
others of nearly that fingerprint.  Repeated rows are copies, other columns are
ignored, an empty table has no groups, and texts may have any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.bk_forest import Forest
from vulnspark.llm.components import connected_components
from vulnspark.llm.tables import stored
from vulnspark.llm.words import pieces

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
QUARTER_BITS = 16
SHARD = 8192
KEYS = ["shard", "low", "high"]

_SOME = 1 << 16


def text_fingerprint(text: bytes) -> int:
    """The SimHash of a text in UTF-8."""
    words = text.lower().split()  # of bytes, so only A to Z change, and words end at ASCII space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(SHINGLE_WORDS, len(words))
    digest = xxhash.xxh64_intdigest
    total, bits = len(words) - width + 1, np.zeros(64, np.int64)
    for i in range(0, total, _SOME):
        last = min(i + _SOME, total)
        runs = zip(starts[i:last].tolist(), ends[i + width - 1 : last + width - 1].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in runs], np.uint64)
        bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column) -> Column:
    """The SimHash of each text as a long."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        found = [
            text_fingerprint(data[start:end].tobytes())
            for data, offsets in pieces(column)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _dealt(prints: DataFrame) -> DataFrame:
    """print, shard, low and high: each fingerprint in its four shards.

    The pieces of a large shard meet in pairs, each pair (low and high) as a
    shard of its own.
    """
    quarters = F.array(*[F.shiftrightunsigned("print", QUARTER_BITS * i).bitwiseAND(2**QUARTER_BITS - 1) * 4 + i for i in range(4)])
    shards = prints.select("print", F.explode(quarters).alias("shard"))
    large = shards.groupBy(F.col("shard").alias("of_shard")).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("pieces"))
    sized = shards.join(large.where("pieces > 1"), F.col("shard") == F.col("of_shard"), "left")
    piece = F.pmod(F.xxhash64("print"), F.coalesce("pieces", F.lit(1))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: other != piece)
    met = sized.select("print", "shard", piece.alias("piece"), F.explode(F.coalesce(others, F.array(F.lit(0)))).alias("other"))
    return met.select("print", "shard", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))


def changes(keys: list[np.ndarray]) -> np.ndarray:
    """Whether each row of some sorted columns but the first differs from the one before it."""
    return np.any([column[1:] != column[:-1] for column in keys], axis=0)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The sorted rows of a task in tables that never part rows with equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and any(held[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        new = np.flatnonzero(changes([np.asarray(batch.column(key)) for key in keys]))
        if len(new):
            last = int(new[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints of each shard."""
    for table in _whole_groups(batches, KEYS):
        prints = np.asarray(table.column("print")).view(np.uint64)
        keys = [np.asarray(table.column(key)) for key in KEYS]
        label = Forest(prints, changes(keys)).components(RADIUS)
        moved = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[label[moved]].view(np.int64))], names=["a", "b"]
        )


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """node and component of all different fingerprints (print) that link with another."""
    meeting = _dealt(prints).repartition(*KEYS).sortWithinPartitions(*KEYS)
    return connected_components(meeting.mapInArrow(_search, "a long, b long"))


def simhash_groups(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id (least doc_id of the group) of every document."""
    rows = stored(documents.select("doc_id", fingerprint(F.col("text")).alias("print")))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    links = linked_fingerprints(prints.select("print"))
    members = prints.join(links, prints["print"] == links["node"], "left").select(
        F.col("print").alias("of_print"), F.coalesce("component", "print").alias("component"), "least"
    )
    firsts = members.groupBy(F.col("component").alias("of_component")).agg(F.min("least").alias("component_id"))
    groups = stored(members.join(firsts, members["component"] == firsts["of_component"]).select("of_print", "component_id"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return rows.join(groups, rows["print"] == groups["of_print"]).select("doc_id", digits.alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of the table ``documents`` in a folder."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
