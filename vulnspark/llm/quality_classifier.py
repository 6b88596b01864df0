"""A quality score learned from labelled documents.

A document is described by statistics of its text: shares of capitals,
digits, symbols and short, distinct or repeated words.  Random Fourier
features turn them into a vector whose inner products approximate a Gaussian
kernel, so that ridge regression on the vector is kernel ridge regression
with a model of fixed size.  The regression needs only sums over the labelled
rows, which every task adds up for its own rows.  A monotone step function,
fitted on labelled rows that the regression has not seen, turns its output
into a probability.

Fitting reads every labelled row of the training folds; nothing is sampled.
Null texts are scored as empty ones.  Labels other than 0 and 1, and those
without a document, are not used; without any usable label the score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.statistics import text_statistics
from vulnspark.llm.tables import stored

FEATURES = 384
"""Random features; the sums hold about half their square in numbers."""

WIDTH = 3.0
"""Width of the Gaussian kernel, in standard deviations of a statistic."""

RIDGE = 1e-4
STEPS = 1000
"""Scores are calibrated in this many equal steps."""

FOLDS, HELD_OUT, CALIBRATION = 4, 2, 3
"""Documents fall into folds by id; one is held out, one calibrates, the others train."""

THRESHOLD = 0.7


def describe(counts: Column) -> Column:
    """The statistics that a score may depend on, as an array of numbers."""
    words = F.greatest(counts["n_words"], F.lit(1))
    letters = F.greatest(counts["word_chars"], F.lit(1))
    per_word = ("n_symbols", "n_marks", "n_stops", "n_bars", "n_same_as_last", "n_short_words", "n_repeat_words", "n_newlines")
    return F.array(
        F.log1p(counts["n_words"]),
        counts["word_chars"] / words,
        counts["n_distinct_words"] / F.sqrt(words),
        counts["n_distinct_words"] / words,
        *(F.sqrt(counts[name] / words) for name in per_word),
        *(F.sqrt(counts[name] / letters) for name in ("n_upper", "n_digits", "n_wide")),
    )


def fold(doc_id: Column) -> Column:
    """The fold of a document; a null id falls into the held-out fold."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)), F.lit(HELD_OUT))


@dataclass
class Model:
    """Everything that scoring needs; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """The random features of some rows, and a constant."""
        waves = np.cos(((rows - self.mean) / self.scale).clip(-8, 8) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / waves.shape[1]), np.ones((len(rows), 1))])

    def raw_steps(self, rows: np.ndarray) -> np.ndarray:
        return (self.expand(rows) @ self.weights * STEPS).round().clip(0, STEPS).astype(int)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.steps[self.raw_steps(rows)]


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def summed(rows: DataFrame, model: Model) -> np.ndarray | None:
    """Normal equations of the ridge regression, summed over all rows.

    Each task returns one matrix for its rows; the matrices are added in a
    tree on the executors, so the driver receives a few whatever the input.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                expanded = np.hstack([model.expand(as_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
                part = expanded.T @ expanded
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = rows.select("described", F.col("quality").cast("double")).mapInArrow(add_up, "sums binary").rdd
    matrices = parts.map(lambda row: np.frombuffer(row.sums)).filter(len)
    size = model.directions.shape[1] + 2
    total = matrices.treeAggregate(np.zeros(size * size), np.add, np.add, depth=3)
    return total.reshape(size, size) if total.any() else None


def isotonic(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to the observed ones (pool adjacent violators).

    Steps without a trial take the value of the step below.
    """
    blocks: list[list[float]] = []
    for good, seen in zip(successes, trials):
        blocks.append([good, seen, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good_last, seen_last, length = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good_last, blocks[-1][1] + seen_last, blocks[-1][2] + length]
    return np.concatenate([np.full(length, good / seen if seen else 0.5) for good, seen, length in blocks])


def fit(labelled: DataFrame, seed: int = 7) -> Model | None:
    """Fit on rows with columns described, quality (0 or 1) and fold."""
    train = labelled.where(~F.col("fold").isin(HELD_OUT, CALIBRATION))
    places = train.select(F.posexplode("described").alias("place", "value")).groupBy("place")
    moments = places.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale")).orderBy("place").collect()
    if not moments:
        return None
    random = np.random.default_rng(seed)
    scale = np.array([m.scale for m in moments])
    model = Model(
        mean=np.array([m.mean for m in moments]),
        scale=np.where(scale > 1e-9, scale, 1.0),
        directions=random.normal(size=(len(moments), FEATURES)) / WIDTH,
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        steps=np.linspace(0, 1, STEPS + 1),
    )
    sums = summed(train, model)
    rows = sums[-2, -2]
    model.weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * rows * np.eye(FEATURES + 1), sums[:-1, -1])

    @F.arrow_udf("int")
    def step(column: pa.Array) -> pa.Array:
        return pa.array(model.raw_steps(as_matrix(column)), pa.int32())

    seen = labelled.where(F.col("fold") == CALIBRATION).groupBy(step("described").alias("step"))
    trials, successes = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    for row in seen.agg(F.count("*").alias("trials"), F.sum("quality").alias("successes")).collect():  # one row per step
        trials[row.step], successes[row.step] = row.trials, row.successes
    if trials.any():
        # The lowest step counts one failure and the highest one success, so that
        # the function rises where no labelled row has fallen.
        trials[[0, -1]] += 1
        successes[-1] += 1
        model.steps = isotonic(successes, trials)
    return model


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    The texts are read once; the stored table of their statistics serves the
    fit and the scores.  A document with several labels counts once for each.
    """
    described = stored(
        documents.select("doc_id", describe(text_statistics(F.col("text"))).alias("described"), fold(F.col("doc_id")).alias("fold"))
    )
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    model = fit(stored(described.join(usable, "doc_id").where(F.col("fold") != HELD_OUT)))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(as_matrix(column)) if model else np.full(len(column), 0.5), pa.float64())

    scored = described.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), score("described").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_scores(spark, folder: str) -> DataFrame:
    """Quality scores of ``documents``, learned from ``labels``, in a folder."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
