"""Mix sources to target sizes by weighted sampling without replacement.

Every source gets a share of the whole by its weight, but at most three times
its own size; what is cut off goes to the others by weight.  A source whose
target exceeds its size is taken whole as often as it fits (complete epochs).
The rest comes from a weighted random order: each document draws a uniform
number u from a hash of its id and text and is placed at -log(u) / weight, so
better documents tend to come first.  They are taken in that order as long as
they fit the source's budget; what is then left goes to the one other document
whose size comes closest to it.

The order is never sorted as a whole.  Places are summed in fine ranges, and
only the one range of each source in which the budget runs out is sorted, so a
source may hold any share of all rows.  The outcome is a small table, one row
for each source, which says how many epochs it gets and up to which place its
documents are taken once more.

Draws depend on nothing but id and text, so reruns agree.  Repeated rows have
one place and are taken alike.  Null texts have size 0; null sources form a
source, the last in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnspark.llm.statistics import text_statistics
from vulnspark.llm.tables import free_name, same, sized, stored

MOST_EPOCHS = 3
WEIGHTS = (1, 2, 3)
"""Weights of the sources in the order of their names, repeating."""

RANGES = 1 << 16
LEAST_QUALITY = 0.1


def quality_weight(counts: Column) -> Column:
    """From 0.1 to 1: lower for repeated words, symbols and capitals."""
    words = F.greatest(counts["n_words"], F.lit(1))
    plain = F.lit(1.0) - F.least(F.lit(1.0), counts["n_symbols"] / words)
    fresh = F.lit(1.0) - counts["n_repeat_words"] / words
    quiet = F.lit(1.0) - counts["n_upper"] / F.greatest(counts["word_chars"], F.lit(1))
    return F.greatest(F.lit(LEAST_QUALITY), plain * fresh * quiet)


def place(doc_id: Column, text: Column, weight: Column, seed: int = 0) -> Column:
    """Where a document stands in its source's random order: an exponential number with the weight as rate."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return -F.log(drawn) / weight


def range_of(place: Column) -> Column:
    """The fine range of the order that a place falls into."""
    return F.floor(RANGES * (1 - F.exp(-LEAST_QUALITY * place)))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, source, size in words and place of every document."""
    counts = documents.select("doc_id", "source", "text", text_statistics(F.col("text")).alias("counts"))
    return counts.select(
        "doc_id",
        "source",
        F.col("counts.n_words").alias("size"),
        place(F.col("doc_id"), F.col("text"), quality_weight(F.col("counts"))).alias("place"),
    )


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    With sources ordered by how much room their weight leaves them, the ones
    in front are capped; the level of the others follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighted = weighted.withColumn("room", MOST_EPOCHS * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(MOST_EPOCHS * F.col("source_size")).over(before), F.lit(0))
    sharing = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levelled = weighted.withColumn("level", left / sharing)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level")))
    return levelled.withColumn("found", level.over(whole)).select(
        "source",
        "source_size",
        F.least((MOST_EPOCHS * F.col("source_size")).cast("double"), F.col("found.level") * F.col("weight")).alias("target"),
    )


def plan(documents: DataFrame) -> DataFrame:
    """For each source: size, target, complete epochs, and how far the next one goes.

    ``documents`` has the columns of ``measured`` and is read four times.
    """
    budgets = targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.least(F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))), F.lit(MOST_EPOCHS))
    budgets = budgets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    budgets = sized(stored(budgets.withColumnRenamed("source", "of_source")))

    part = range_of(F.col("place")).alias("part")
    sums = documents.groupBy("source", part).agg(F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("part")
    summed = sums.withColumn("before", F.sum("size").over(running) - F.col("size"))
    reached = summed.join(budgets, same(summed, budgets, {"source": "of_source"})).where(F.col("before") < F.col("rest"))
    last = reached.groupBy("of_source").agg(F.max(F.struct("part", "before", "rest")).alias("last"))
    last = sized(stored(last.select("of_source", "last.*").withColumnsRenamed({"part": "last_part", "of_source": "in_source"})))

    edge = documents.join(last, same(documents, last, {"source": "in_source"}) & (part == last["last_part"]))
    order = Window.partitionBy("in_source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    fitting = edge.withColumn("used", F.col("before") + F.sum("size").over(order)).where(F.col("used") <= F.col("rest"))
    ends = fitting.groupBy(F.col("in_source").alias("end_source")).agg(F.max("place").alias("last_place"), F.max("used").alias("used"))
    joined = budgets.join(last.drop("rest"), same(budgets, last, {"of_source": "in_source"}), "left")
    joined = joined.join(ends, same(joined, ends, {"of_source": "end_source"}), "left")
    gap = F.col("rest") - F.coalesce("used", "before", F.lit(0))
    found = sized(stored(joined.select("of_source", "source_size", "target", "epochs", "last_part", "last_place", gap.alias("gap"))))

    off = F.abs(F.col("size") - F.col("gap"))
    others = documents.join(found, same(documents, found, {"source": "of_source"})).where(~in_front() & (off < F.col("gap")))
    closing = others.groupBy(F.col("of_source").alias("gap_source")).agg(F.min(F.struct(off.alias("off"), "place")).alias("closing"))
    return found.join(closing, same(found, closing, {"of_source": "gap_source"}), "left").withColumn("closing", F.col("closing.place"))


def in_front() -> Column:
    """The document lies in the part of the order that the last epoch takes."""
    part = range_of(F.col("place"))
    edge = (part == F.col("last_part")) & (F.col("place") <= F.col("last_place"))
    return F.coalesce((part < F.col("last_part")) | edge, F.lit(False))


def copies() -> Column:
    """How often a document is taken, once its source's plan is joined."""
    once_more = in_front() | F.coalesce(F.col("place") == F.col("closing"), F.lit(False))
    return F.least(F.col("epochs") + once_more.cast("int"), F.lit(MOST_EPOCHS))


def mixture(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, repeats counted) of every document."""
    sizes = stored(measured(documents))
    sources = sized(stored(plan(sizes)))
    joined = sizes.join(sources, same(sizes, sources, {"source": "of_source"}))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).cast("bigint").alias("taken"))


def mix(documents: DataFrame) -> DataFrame:
    """The mixed documents with all their columns, each as often as it is taken."""
    sources = sized(stored(plan(stored(measured(documents)))))
    row = free_name(documents, "row")
    packed = documents.select(F.struct("*").alias(row), "doc_id", "source", "text", text_statistics(F.col("text")).alias("counts"))
    placed = packed.select(row, "source", place(F.col("doc_id"), F.col("text"), quality_weight(F.col("counts"))).alias("place"))
    taken = placed.join(sources, same(placed, sources, {"source": "of_source"})).select(row, copies().cast("int").alias("copies"))
    return taken.select(row, F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(f"{row}.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of the table ``documents`` in a folder."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet"))
