"""Whiten embeddings: uncorrelated components of variance one.

The covariance of two dimensions follows from variances alone: it is half of what
the variance of their sum exceeds the sum of their variances by. So tasks add up
the squares of every centred dimension and of every sum of two, all in whole
numbers, and the matrix made of these totals has no rounding before its eigenvectors
are sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import ARRAY_BYTES, map_texts, pieces_of
from retailflow.llm.components import checkpointed

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries must be smaller than this; infinities and NaN are not.
LARGEST = 2.0**50
#: Components of a smaller share of all variance are rounding errors of constant directions.
LEAST_SHARE = 1e-13
ADDED = "whitened array<double>, deviation decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """n: distinct vectors learned from. sums: their total in each dimension.
    vectors: one unit eigenvector per column. values: their eigenvalues, falling.
    identity_error: how far the whitened vectors' covariance is from the identity."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def deviations(self, codes: np.ndarray) -> np.ndarray:
        """n * x - S, exact: long where it fits, else Python's integers."""
        largest = self.n * int(np.abs(codes).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest < 2**62 else object
        return codes.astype(kind) * self.n - np.array(self.sums, kind)

    def whitened(self, codes: np.ndarray) -> np.ndarray:
        return self.deviations(codes).astype(np.float64) / self.n @ self.vectors / np.sqrt(self.values)


def usable(column: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return (F.size(column) > 0) & F.forall(column, lambda c: F.abs(c.cast("double")) < LARGEST)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def codes_of(vectors: pa.Array) -> np.ndarray:
    return np.floor(matrix(vectors).astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def exact_squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension (on the diagonal) and of each sum of two (above it)."""
    largest = int(np.abs(rows).max(initial=0))
    if 4 * largest * largest * len(rows) >= 2**63:
        rows = rows.astype(object)
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for i in range(rows.shape[1]):
        both = rows[:, i:] + rows[:, i : i + 1]
        both[:, 0] = rows[:, i]
        total[i, i:] = (both * both).sum(0)
    return total


def square_sums(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in pieces_of(batch, ARRAY_BYTES):
            total = total + exact_squares(matrix(part.column(0)) - centre)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(centre))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([int(v) for v in total[i, j]], pa.decimal128(38))], ["i", "j", "squares"])


def product_sums(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Sums of the whitened components' products, and of the components themselves in column -1."""
    k = len(model.values)
    total = np.zeros((k, k + 1))
    for batch in batches:
        for part in pieces_of(batch, ARRAY_BYTES):
            w = model.whitened(matrix(part.column(0)))
            total += np.c_[w.T @ w, w.sum(0)]
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "products"])


def covariance(n: int, rest: list[int], squares: np.ndarray) -> np.ndarray:
    """Each entry rounded once. rest: totals of the centred dimensions, which the whole-number centre leaves over."""
    d = len(rest)
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(d)]
    found = np.zeros((d, d))
    for i in range(d):
        found[i, i] = own[i] / n**2
        for j in range(i + 1, d):
            found[i, j] = found[j, i] = (n * squares[i, j] - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) / (2 * n**2)
    return found


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn the components from each distinct vector once, in whole numbers.

    Vectors that are null or hold a null or non-finite entry are left out, as are
    those whose length is not the most frequent one. Directions without variance
    give no component. None where no vector is left. The driver gets totals for
    each pair of dimensions, never rows.
    """
    code = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    distinct = checkpointed(df.where(usable(column)).select(code.alias("codes")).distinct())
    sizes = distinct.groupBy(F.size("codes").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).head()
    if sizes is None:
        return None
    d, n = sizes["d"], sizes["count"]
    codes = distinct.where(F.size("codes") == d)
    totals = codes.select(F.posexplode("codes")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
    sums = [int(r.total) for r in sorted(totals)]
    centre = [s // n for s in sums]
    squares = np.zeros((d, d), object)
    for r in codes.mapInArrow(lambda b: square_sums(b, np.array(centre)), "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares").alias("squares")).toLocalIterator():
        squares[r.i, r.j] = int(r.squares)
    found = covariance(n, [s - n * c for s, c in zip(sums, centre)], squares)
    values, vectors = np.linalg.eigh(found)
    trace = float(np.trace(found))
    kept = [i for i in reversed(range(d)) if values[i] > LEAST_SHARE * trace][:components]
    vectors = vectors[:, kept] * np.sign(vectors[np.abs(vectors[:, kept]).argmax(0), kept])
    model = Whitening(n, sums, vectors, values[kept], trace)
    if not kept:
        return model
    products = np.zeros((len(kept), len(kept) + 1))
    for r in codes.mapInArrow(lambda b: product_sums(b, model), "i int, j int, products double").groupBy("i", "j").agg(F.sum("products").alias("products")).collect():
        products[r.i, r.j] = r.products / n
    error = np.abs(products[:, :-1] - np.outer(products[:, -1], products[:, -1]) - np.eye(len(kept))).max()
    return Whitening(n, sums, vectors, values[kept], trace, float(error))


def whiten(df: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Add `whitened`, the vector's components, and `deviation`, the exact squared
    length of n * x - S; columns of these names are replaced.

    Rows that `fit_whitening` would leave out are dropped; repeated rows stay.
    """
    if model is None:
        return df.drop("whitened", "deviation").where("false").selectExpr("*", "cast(null as array<double>) as whitened", "cast(null as decimal(38,0)) as deviation")

    def values(vectors: pa.Array) -> list[pa.Array]:
        codes = codes_of(vectors)
        whitened = model.whitened(codes)
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * whitened.shape[1]
        far = model.deviations(codes)
        far = far.astype(object) if int(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= 2**63 else far
        return [pa.ListArray.from_arrays(offsets, whitened.ravel()), pa.array([int(v) for v in (far * far).sum(1)], pa.decimal128(38))]

    given = df.where(usable(column) & (F.size(column) == len(model.sums)))
    return map_texts(given, column, ADDED, values, arrays=True)


def components_of(df: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    n: distinct vectors. deviation: exact, as in `whiten`. explained: the component's
    share of all variance. identity_error: measured on the whitened vectors.
    """
    model = fit_whitening(df, column, components)
    shares = [] if model is None else [float(v / model.trace) for v in model.values]
    long = whiten(df.select(key, column), model, column).select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(
        key, (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.array(*map(F.lit, shares)).cast("array<double>")[F.col("place")].alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
