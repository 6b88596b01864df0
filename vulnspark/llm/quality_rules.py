"""Quality rules whose cutoffs follow each language and source.

Two fixed rules drop documents with hardly any words or with too many words
in repeated runs.  Every document also gets a few measures of its form
(length of its words, share of symbols and of capitals).  For each language and source the
distribution of each measure is kept as a quantile sketch: counts over
buckets whose bounds grow by a constant factor.  A quantile read from it is
off by one per cent of its value at most, and two sketches merge by adding
their counts, so the sketches are one grouped count, whatever the order or
the size of the input.  A document is rejected when a measure lies far
outside the middle half of its group.  Groups with few documents use the
merged sketch of their language, or of everything.

Null text, language or source: a null text is an empty one; null languages
and sources form groups of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.llm.statistics import text_statistics
from vulnspark.llm.tables import free_name, same, sized, stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

GROWTH = 1.02
"""Factor between the bounds of neighbouring sketch buckets."""

SMALLEST = 1e-4
"""Measures below this share the sketch's first bucket."""

MIN_GROUP = 200
"""Documents that a group needs for cutoffs of its own."""

FENCE = 6.0
"""How many spreads beyond the quartiles a measure may lie."""

MEASURES = {"word_length": 0.5, "symbols": 0.05, "capitals": 0.05}
"""Each measure with the least spread that its cutoff assumes.

Without one, a group in which nearly all documents are alike would reject
every document that differs at all.
"""


def measures(counts: Column) -> dict[str, Column]:
    """The measures of a document, from its text statistics."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "word_length": counts["word_chars"] / words,
        "symbols": counts["n_symbols"] / words,
        "capitals": counts["n_upper"] / F.greatest(counts["word_chars"], F.lit(1)),
    }


def base_failed(counts: Column) -> Column:
    """Too few words, or too large a share of them in repeated runs."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches: documents per language, source, measure and bucket."""
    pairs = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES))
    bucket = F.round(F.log(F.greatest(F.col("pair.value"), F.lit(SMALLEST))) / math.log(GROWTH)).cast("int")
    return (
        measured.select("lang", "source", F.explode(pairs).alias("pair"))
        .groupBy("lang", "source", F.col("pair.measure").alias("measure"), bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def cutoffs(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest and highest accepted value of each measure, per key.

    Sketches of finer groups are merged by adding their counts.
    """
    merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("documents").alias("documents"))
    group = Window.partitionBy(*keys, "measure")
    value = F.when(F.pow(F.lit(GROWTH), "bucket") <= SMALLEST * GROWTH, F.lit(0.0)).otherwise(F.pow(F.lit(GROWTH), "bucket"))
    ranked = merged.select(
        *keys,
        "measure",
        value.alias("value"),
        F.sum("documents").over(group.orderBy("bucket")).alias("rank"),
        F.sum("documents").over(group).alias("documents"),
    )
    quartiles = ranked.groupBy(*keys, "measure").agg(
        F.min(F.when(F.col("rank") >= 0.25 * F.col("documents"), F.col("value"))).alias("low"),
        F.min(F.when(F.col("rank") >= 0.75 * F.col("documents"), F.col("value"))).alias("high"),
        F.max("documents").alias("documents"),
    )
    least = F.element_at(F.create_map(*(F.lit(x) for pair in MEASURES.items() for x in pair)), F.col("measure"))
    reach = FENCE * F.greatest(F.col("high") - F.col("low"), least)
    limits = F.struct((F.col("low") - reach).alias("low"), (F.col("high") + reach).alias("high"))
    return quartiles.groupBy(*keys).agg(
        F.max("documents").alias("documents"),
        *(F.max(F.when(F.col("measure") == name, limits)).alias(name) for name in MEASURES),
    )


def group_cutoffs(sketch: DataFrame) -> DataFrame:
    """Cutoffs of each language and source: its own, or a wider group's if it is small."""
    own = cutoffs(sketch, ["lang", "source"])
    wider = cutoffs(sketch, ["lang"]).withColumnsRenamed({"lang": "wide_lang", "documents": "wide_documents"} | {m: f"wide_{m}" for m in MEASURES})
    everything = cutoffs(sketch.withColumn("all", F.lit(1)), ["all"]).select(*(F.col(m).alias(f"all_{m}") for m in MEASURES))
    joined = own.join(wider, same(own, wider, {"lang": "wide_lang"})).crossJoin(F.broadcast(everything))  # one row
    chosen = (
        F.when(F.col("documents") >= MIN_GROUP, F.col(m)).when(F.col("wide_documents") >= MIN_GROUP, F.col(f"wide_{m}")).otherwise(F.col(f"all_{m}")).alias(m)
        for m in MEASURES
    )
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*chosen).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, name: str = "kept") -> DataFrame:
    """Join the cutoffs and add ``name``: every measure lies within them."""
    within = F.lit(True)
    for measure in MEASURES:
        within &= F.col(measure).between(F.col(f"limits.{measure}.low"), F.col(f"limits.{measure}.high"))
    joined = measured.join(limits, same(measured, limits, {"lang": "of_lang", "source": "of_source"}), "left")
    return joined.withColumn(name, ~F.col("failed") & F.coalesce(within, F.lit(True)))


def measure_documents(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source, text statistics, measures and the fixed rules' verdict."""
    counts = documents.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("counts"))
    return counts.select("*", base_failed(F.col("counts")).alias("failed")).withColumns(measures(F.col("counts")))


def quality_report(documents: DataFrame) -> DataFrame:
    """Each document's counts and whether the rules keep it.

    The texts are read once; the narrow table of counts is stored for the two
    passes that follow, one for the cutoffs and one for the verdicts.
    """
    measured = stored(measure_documents(documents))
    limits = sized(stored(group_cutoffs(sketches(measured))))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(measured, limits).select(
        "doc_id", *(F.col(f"counts.{c}") for c in counts), F.col("failed").alias("base_failed"), "kept"
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    The texts are measured twice, for the cutoffs and for the verdicts, which
    costs less than to store or shuffle them.
    """
    limits = sized(stored(group_cutoffs(sketches(measure_documents(documents)))))
    row = free_name(documents, "row")
    packed = documents.select(F.struct("*").alias(row), "lang", "source", text_statistics(F.col("text")).alias("counts"))
    measured = packed.select("*", base_failed(F.col("counts")).alias("failed")).withColumns(measures(F.col("counts")))
    return judge(measured, limits).where("kept").select(f"{row}.*")


def document_quality(spark, folder: str) -> DataFrame:
    """The quality report of the table ``documents`` in a folder."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
