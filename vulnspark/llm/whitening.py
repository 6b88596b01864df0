"""Whiten embeddings: centre them and turn them to uncorrelated components of equal spread.

Entries are first rounded down to steps of 1/256, so sums are exact and equal
vectors are recognised.  Statistics are taken over the different vectors, each
counted once, so a vector that is repeated very often doesn't bend the space.

The components are the right singular vectors of the centred vectors X.  They
come from a triangular factor R with X = QR, found by shifted CholeskyQR: each
pass sums the products of all pairs of columns of XR^-1 (the Gram matrix),
takes its Cholesky factor, with a small shift in the first place so that it
exists, and multiplies it to R.  After two or three passes Q is orthonormal to
the last digits, which the eigenvectors of a covariance matrix would not be
where components differ much in spread.  Only matrices as wide as a vector
reach the driver.

Rows without a vector, or with a missing or infinite entry in it, are left out,
as are vectors of another length than most have.  Repeated rows keep their own
results, other columns are ignored, and a table without two different vectors
has no components, so nothing is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.tables import stored

STEPS = 256
"""Steps of an entry to a whole."""
COMPONENTS = 4
PASSES = 6
"""Most passes of the factorisation; three are enough unless columns hardly vary."""
LONGEST = 2**63 - 1


@dataclass
class Whitening:
    """Components (one a row) with the variances along them, for vectors in steps.

    ``count`` vectors were used, with ``sums`` in each dimension and the total
    variance ``spread``; ``error`` is the largest entry by which the covariance
    of their whitened values differs from the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    spread: float
    error: float = 0.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ (self.components / np.sqrt(self.variances)[:, None]).T


def in_steps(embeddings: DataFrame) -> DataFrame:
    """vec_id and steps (whole numbers) of all rows with a complete vector."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The products of all pairs of columns of the changed vectors, summed over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                changed = change(_matrix(batch.column(0)))
                total = total + changed.T @ changed
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "products": list(total)})

    rows = vectors.select("steps").mapInArrow(partial, "i int, products array<double>")
    sums = rows.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    found = {(row["i"], row["j"]): row["product"] for row in sums.collect()}
    width = max(i for i, _ in found) + 1
    return np.array([[found[i, j] for j in range(width)] for i in range(width)])


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, column by column."""
    result = np.empty_like(rows)
    for j in range(rows.shape[1]):
        result[:, j] = (rows[:, j] - result[:, :j] @ factor[:j, j]) / factor[j, j]
    return result


def _root(products: np.ndarray) -> np.ndarray:
    """F with F'F = products, also where these are singular."""
    values, vectors = np.linalg.eigh(products)
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


def triangular_factors(vectors: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """A matrix whose right singular vectors and singular values are those of the centred vectors."""
    width = len(mean)
    factors: list[np.ndarray] = []

    def orthogonal(steps: np.ndarray) -> np.ndarray:
        rows = steps - mean
        for factor in factors:
            rows = divide(rows, factor)
        return rows

    for _ in range(PASSES):
        products = gram(vectors, orthogonal)
        # A direction without any spread stays at zero; all others end at one.
        if factors and np.abs(products @ products - products).max() < 1e-12:
            break
        shift = 11 * (width * min(count, 2**40) + width * (width + 1)) * np.finfo(float).eps * np.trace(products) / width
        if factors:
            shift = min(shift, 1e-13)
        factors.append(np.linalg.cholesky(products + shift * np.eye(width)).T)
    whole = _root(products)
    for factor in reversed(factors):
        whole = whole @ factor
    return whole


def fit(steps: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The whitening of the different vectors in ``steps``, with up to ``most`` components.

    None if they have no spread.
    """
    different = stored(steps.select("steps").distinct())
    lengths = different.groupBy(F.size("steps").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None or usual["n"] < 2:
        return None
    different = different.where(F.size("steps") == usual["length"])
    each = different.select(F.posexplode("steps").alias("i", "step")).groupBy("i").agg(F.sum("step").alias("sum"))
    sums = np.array([row["sum"] for row in sorted(each.collect(), key=lambda r: r["i"])], np.int64)
    count = usual["n"]
    whole = triangular_factors(different, count, sums / count)
    _, values, components = np.linalg.svd(whole)
    kept = min(most, int(np.sum(values > values[0] * max(whole.shape) * np.finfo(float).eps)))
    variances = values**2 / count
    found = Whitening(count, sums, components[:kept], variances[:kept], float(variances.sum()))
    found.error = float(np.abs(gram(different, found) / count - np.eye(kept)).max())
    return found


def deviations(steps: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance of each vector from the mean, times the squared count, exactly.

    None where it is beyond a long.
    """
    longest = 2 * max(float(np.abs(steps).max(initial=0)) * count, float(np.abs(sums).max()))
    exact = np.int64 if longest**2 * len(sums) < LONGEST else object
    distance = steps.astype(exact) * count - sums.astype(exact)
    return [value if value <= LONGEST else None for value in (distance * distance).sum(axis=1).tolist()]


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (different
    vectors), deviation (see ``deviations``), whitened, explained (the
    component's share of the variance) and identity_error.
    """
    steps = in_steps(embeddings)
    found = fit(steps, most)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    kept = len(found.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(1))
            rows = pa.array(np.repeat(np.arange(len(vectors)), kept))
            numbers = np.tile(np.arange(kept), len(vectors))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(rows),
                "component": pa.array(numbers + 1, pa.int32()),
                "n": pa.array(np.full(len(numbers), found.count)),
                "deviation": pa.array(deviations(vectors, found.count, found.sums), pa.int64()).take(rows),
                "whitened": pa.array(found(vectors).ravel()),
                "explained": pa.array((found.variances / found.spread)[numbers]),
                "identity_error": pa.array(np.full(len(numbers), found.error)),
            })

    return steps.where(F.size("steps") == len(found.sums)).mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` of a folder, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
