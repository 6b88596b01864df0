"""Groups of documents that share most of their word shingles.

A document's set holds its distinct runs of some words (``width``, four unless
given), A to Z in lower case.  Two documents link when the Jaccard similarity
of their sets is at least ``wanted`` (0.85 unless given); groups are the
connected components of the links.  A document without words links with
nothing, and neither does a null text.

1. Every text is read once and leaves a few numbers: the size of its set, a
   hash of the set, and some band hashes, each made of a few minimum hashes.
   Copies have equal hashes and go on as one set.
2. Sets that share a band hash belong to one cluster.  Two sets that are just
   similar enough share none with a chance of at most 6 in a billion, whatever
   similarity is wanted; unrelated sets hardly ever share one.
3. Each cluster is searched for links with a signature tree, token by token
   where the tree can't exclude a pair.  Clusters over ``BLOCK_TOKENS`` are
   cut into blocks, and every pair of blocks is searched by a task of its own.
   All links are counted, those of copies through the number of their copies.

Nothing about single documents passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.components import connected_components
from vulnspark.llm.signature_tree import SignatureTree
from vulnspark.llm.tables import free_name, join_totals, same, sized, stored
from vulnspark.llm.words import find_words, mix, pieces

SHINGLE_WORDS = 4
WANTED = (85, 100)
"""Least similarity, as a fraction."""

MISSED = 6e-9
"""Highest chance that two sets with the least similarity share no band."""
HASHES = 240
"""Minimum hashes of a set, unless single ones in more bands are needed."""
BLOCK_TOKENS = 2_000_000

_STEP = 512


def band_shape(wanted: tuple[int, int]) -> tuple[int, int]:
    """How many bands there are and how many minimum hashes each has.

    Longer bands bring fewer unrelated sets together, so they are as long as
    ``MISSED`` allows.
    """
    similarity = min(wanted[0] / wanted[1], 0.99)
    for length in range(HASHES, 0, -1):
        if (1 - similarity**length) ** (HASHES // length) <= MISSED:
            return HASHES // length, length
    return math.ceil(math.log(MISSED) / math.log1p(-similarity)), 1


def slopes(count: int) -> np.ndarray:
    """The odd factors of the minimum hashes."""
    return (np.random.default_rng(11).integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def band_hashes(tokens: np.ndarray, factors: np.ndarray, count: int) -> np.ndarray:
    """One hash for each of ``count`` bands of minimum hashes of a set."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), _STEP):
        np.minimum(least, (factors * short[None, start : start + _STEP]).min(axis=1), out=least)
    bands = np.arange(count, dtype=np.uint64)
    for column in least.reshape(count, -1).T:
        bands = mix(bands + column)
    return mix(bands)


def shingle_sets(column: pa.Array, width: int):
    """The sorted distinct shingle hashes of each text."""
    for data, offsets in pieces(column):
        for runs in find_words(data, offsets, lower=True).shingles(width):
            yield np.unique(runs)


def sketch(text: Column, width: int = SHINGLE_WORDS, wanted: tuple[int, int] = WANTED) -> Column:
    """Struct of n_shingles, set (a hash of the whole set) and bands for each text."""
    count, length = band_shape(wanted)
    factors = slopes(count * length)

    @F.arrow_udf("struct<n_shingles: bigint, set: bigint, bands: array<bigint>>")
    def sketches(column: pa.Array) -> pa.Array:
        sizes, sets, bands = [], [], []
        for tokens in shingle_sets(column, width):
            sizes.append(len(tokens))
            whole = mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))) if len(tokens) else np.zeros(1, np.uint64)
            sets.append(whole.view(np.int64)[0])
            bands.append(band_hashes(tokens, factors, count).view(np.int64) if len(tokens) else np.empty(0, np.int64))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        flat = pa.array(np.concatenate([np.empty(0, np.int64), *bands]))
        arrays = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)]
        return pa.StructArray.from_arrays(arrays, names=["n_shingles", "set", "bands"])

    return sketches(text)


def tokens_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The set of each text as bytes."""

    @F.arrow_udf("binary")
    def sets(column: pa.Array) -> pa.Array:
        return pa.array([tokens.tobytes() for tokens in shingle_sets(column, width)], pa.binary())

    return sets(text)


def clusters(sets: DataFrame) -> DataFrame:
    """node and component for sets (set, bands) that may be similar to another."""
    banded = sets.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("head"), F.max("set").alias("last"), F.count("*").alias("held"))
    shared = stored(shared.where("head != last").drop("last"))
    most = shared.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    return connected_components(join_totals(banded, shared, "band", most).select("set", "head").distinct())


def search_cluster(table: pa.Table, wanted: tuple[int, int] = WANTED) -> pa.Table:
    """Connected sets and numbers of links, within a block of a cluster or between two.

    Each row has a set, one that is connected with it (or itself) and how many
    documents of other sets link with it.
    """
    sets = table.column("set").to_numpy()
    kept = np.sort(np.unique(sets, return_index=True)[1])  # repeated rows bring their set twice
    own = table.column("tokens").cast(pa.large_binary())
    own = (own if len(kept) == len(sets) else own.take(pa.array(kept))).combine_chunks()
    sizes = np.diff(np.frombuffer(own.buffers()[1], np.int64)[: len(own) + 1]) // 8
    copies, block, low, high = (table.column(name).to_numpy()[kept] for name in ["copies", "block", "low", "high"])
    side = np.where(low == high, -1, block)
    tree = SignatureTree(np.frombuffer(own.buffers()[2], np.uint64)[: sizes.sum()], sizes, copies, side, wanted)
    return pa.table({"a": sets[kept], "b": sets[kept][tree.components()], "links": tree.links})


def linked_sets(documents: DataFrame, sets: DataFrame, width: int, wanted: tuple[int, int]) -> DataFrame:
    """node, component and links of all sets that link with another.

    ``links`` is the number of documents with other sets that link with the node.
    ``sets`` has set, n_shingles, copies, bands and first (doc_id and key of a
    document with that set); ``documents`` has doc_id, text and key.
    """
    found = clusters(sets)
    members = found.join(sets.select("set", "n_shingles", "copies", "first"), found["node"] == sets["set"])
    members = members.select("set", F.col("component").alias("cluster"), "n_shingles", "copies", F.col("first.doc_id").alias("of_id"), F.col("first.key").alias("of_key"))
    members = stored(members)
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_TOKENS).cast("int").alias("blocks"), F.count("*").alias("held"))
    members = join_totals(members, blocks, "cluster", members.count()).withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    members = sized(stored(members))
    texts = documents.join(members, same(documents, members, {"key": "of_key", "doc_id": "of_id"}))
    pairs = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = texts.select("set", "cluster", "copies", "block", tokens_of(F.col("text"), width).alias("tokens"), "blocks").select("*", pairs)
    dealt = dealt.select("set", "tokens", "cluster", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def search(table: pa.Table) -> pa.Table:
        return search_cluster(table, wanted)

    searched = stored(dealt.groupBy("cluster", "low", "high").applyInArrow(search, "a bigint, b bigint, links bigint"))
    links = searched.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return connected_components(searched.select("a", "b")).join(links, "node")


def similar_groups(documents: DataFrame, width: int = SHINGLE_WORDS, wanted: tuple[int, int] = WANTED) -> DataFrame:
    """doc_id, key, n_shingles, component_id, n_links and first of every document.

    Sets hold runs of ``width`` words; ``wanted`` is the least similarity of a
    link, as a fraction.

    ``key`` is a hash of the text.  ``component_id`` is the least doc_id of the
    document's group and ``first`` the struct of doc_id and key of one document
    of the group with that id (of the document itself, if it links with nothing).
    ``n_links`` is the number of other rows that link with the document, copies
    and repeated rows included.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    rows = stored(keyed.select("doc_id", "key", sketch(F.col("text"), width, wanted).alias("s")).select("doc_id", "key", "s.*"))
    count = rows.count()
    # Documents without an id come last, so that a group is named by an id if it has one.
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    sets = rows.where("n_shingles > 0").groupBy("set").agg(
        F.min(named).alias("first"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"),
        F.count("*").alias("copies"),
    )
    links = linked_sets(keyed, sets, width, wanted)
    firsts = rows.where("n_shingles > 0").groupBy("set").agg(F.min(named).alias("own"), F.count("*").alias("copies"))
    linked = stored(firsts.join(links, firsts["set"] == links["node"]).select("set", "component", "own", "links"))
    least = linked.groupBy("component").agg(F.min("own").alias("first"), F.count("*").alias("held"))
    moved = join_totals(linked, least, "component", count).select(F.col("set").alias("linked_set"), "first", "links")
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    groups = firsts.join(moved, firsts["set"] == moved["linked_set"], "left").select("set", F.coalesce("first", "own").alias("first"), n_links, F.col("copies").alias("held"))
    worded = join_totals(rows.where("n_shingles > 0").select("doc_id", "key", "n_shingles", "set"), stored(groups), "set", count).drop("set")
    alone = rows.where("n_shingles = 0").select("doc_id", "key", "n_shingles", named.alias("first"), F.lit(0).cast("bigint").alias("n_links"))
    return worded.unionByName(alone).select("doc_id", "key", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links", "first")


def keep_one_of_each_group(documents: DataFrame, width: int = SHINGLE_WORDS, wanted: tuple[int, int] = WANTED) -> DataFrame:
    """The documents without those that are similar to a kept one.

    Of repeated rows one stays.  Documents without words stay as well.
    """
    groups = similar_groups(documents, width, wanted)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key")))
    kept = stored(firsts.select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct())
    row, key = free_name(documents, "row"), free_name(documents, "key")
    packed = documents.select(F.struct("*").alias(row), "doc_id", F.xxhash64("text").alias(key))
    joined = packed.join(kept, same(packed, kept, {key: "kept_key", "doc_id": "kept_id"}), "left_semi")
    return joined.dropDuplicates([key, "doc_id"]).select(f"{row}.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of the table ``documents`` in a folder."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_shingles", "component_id", "n_links")
