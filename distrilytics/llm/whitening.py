"""Whitening of embeddings: uncorrelated components of equal variance.

The components are the eigenvectors of the vectors' covariance. They are found
by divide and conquer: the polar factor of the covariance less a shift has the
value 1 on all eigenvectors above the shift and -1 on those below, so it
projects onto two spaces that are split again until single directions are left.
The polar factor comes from QR-based, dynamically weighted Halley steps (QDWH).

Spark computes everything that grows with the table: distinct vectors, their
sums, the covariance (one partial matrix a task, added up by a shuffle) and the
whitened values. Only the covariance, as wide as a vector, reaches the driver.

Vectors are compared and measured in whole steps of 1 / ``STEPS``. Rows whose
vector is null or empty, or has a null, NaN or infinite entry, are left out.
Where vectors differ in length, the most frequent length is fitted (of equally
frequent ones the longest) and rows of other lengths have null results.
Whitened values are null on components without variance, so on all of them if
only one different vector is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from distrilytics.llm.tables import in_batches, shared_table

STEPS = 256
COMPONENTS = 4
_EPSILON = np.finfo(float).eps
_LONG = 2 ** 63 - 1
_RESULT = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x = a / np.linalg.norm(a)
    low, one = _EPSILON, np.eye(len(a))  # ``low`` bounds the smallest singular value from below
    for _ in range(12):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        weight = np.sqrt(1 + d) + np.sqrt(max(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d)), 0)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, one]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        done = abs(1 - low) < 10 * _EPSILON and np.linalg.norm(new - x) < _EPSILON ** (1 / 3)
        x = (new + new.T) / 2
        if done:
            break
        low = min(low * (weight + b * low ** 2) / (1 + c * low ** 2), 1.0)
    return x


def _split(a: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal eigenvectors of ``a`` as columns, in any order."""
    size = len(a)
    middle = np.median(np.diag(a))
    if size == 1 or np.abs(a - np.diag(np.diag(a))).max() <= _EPSILON * scale:
        return np.eye(size)
    for shift in (middle, np.diag(a).mean(), *(middle + scale * _EPSILON * np.array([1e3, -1e3, 1e6, -1e6]))):
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        # One step of subspace iteration from the projector's longest columns; the rest of q spans the other space.
        longest = np.argsort(-(above ** 2).sum(0), kind="stable")[:rank]
        q, _ = np.linalg.qr(above @ np.linalg.qr(above[:, longest])[0], "complete")
        turned = q.T @ a @ q
        if np.abs(turned[rank:, :rank]).max() <= 100 * size * _EPSILON * scale:
            q[:, :rank] = q[:, :rank] @ _split(turned[:rank, :rank], scale)
            q[:, rank:] = q[:, rank:] @ _split(turned[rank:, rank:], scale)
            return q
    raise ArithmeticError("the eigenvalues could not be told apart")


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and the eigenvectors as columns."""
    scale = np.abs(covariance).max(initial=0)
    if scale == 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    axes = _split(covariance, scale)
    values = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-values, kind="stable")
    return np.where(values > len(values) * _EPSILON * scale, values, 0)[order], axes[:, order]


def stepped(vector: Column) -> Column:
    """A vector in whole steps; null if it can't be measured."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(entries, lambda c: F.floor(c * STEPS)))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _partial_covariance(mean: np.ndarray):
    """Each task's share of the summed products of centred vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column("x")) - mean
                total += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], names=["i", "j", "v"])

    return products


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different vectors with the sums ``sums``:
    the unit ``axes``, as columns, and the variance along each."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float


def fit(distinct: DataFrame, size: int) -> Whitening:
    """Learn from the different vectors ``x``, all of length ``size``."""
    sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i)).cast("decimal(19,0)")) for i in range(size)]).first()
    n, sums = sums[0], [int(s) for s in sums[1:]]
    mean = np.array([s / n for s in sums])
    covariance = np.zeros((size, size))
    products = distinct.transform(in_batches, _partial_covariance(mean), "i int, j int, v double")
    for i, j, v in products.groupBy("i", "j").agg(F.sum("v")).collect():
        covariance[i, j] = covariance[j, i] = v / n
    variances, axes = principal_axes(covariance)
    return Whitening(n, sums, variances, axes, float(np.trace(covariance)))


def _projected(model: Whitening, components: int):
    kept = min(components, len(model.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, object)
        mean = np.array([s / model.n for s in model.sums])
        spread = np.sqrt(model.variances[:kept])
        spread[spread == 0] = np.nan
        for batch in batches:
            fits = np.diff(batch.column("x").offsets.to_numpy()) == len(sums)
            x = _matrix(batch.column("x").filter(pa.array(fits))) if fits.any() else np.zeros((0, len(sums)), np.int64)
            values = np.full((len(fits), kept), np.nan)
            values[fits] = (x - mean) @ model.axes[:, :kept] / spread
            largest = float(np.abs(x.astype(float)).max(initial=0)) * model.n + max(map(abs, model.sums))
            if largest ** 2 * len(sums) < _LONG:
                apart = ((model.n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
            else:  # whole numbers of any size
                apart = [d if d <= _LONG else None for d in ((model.n * x.astype(object) - sums) ** 2).sum(1)]
            deviations = np.full(len(fits), None, object)
            deviations[fits] = apart
            flat = values.ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviations, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, kept, np.int32)), pa.array(flat, mask=np.isnan(flat)))],
                names=["row", "deviation", "whitened"])

    return project


def identity_error(vectors: DataFrame) -> float | None:
    """How far the covariance of the ``whitened`` vectors is from the identity,
    at most, over the components with variance; null without any."""
    count = vectors.agg(F.max(F.size(F.filter("whitened", lambda v: v.isNotNull())))).first()[0] or 0
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return None
    found = vectors.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for (i, j), v in zip(pairs, found))


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None, float | None]:
    """``rows`` without the unusable ones, as ``row`` (all columns but the
    vector), with ``deviation`` (the squared distance from the mean, in steps
    times the number of different vectors; null if it exceeds a long) and
    ``whitened`` (an array with the first components); then what was learned
    and its identity error, measured on the different vectors."""
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector]).alias("row")
    usable = shared_table(rows.select(others, stepped(F.col(f"`{vector}`")).alias("x")).filter(F.size("x") > 0))
    result = StructType([usable.schema["row"], *_RESULT])
    lengths = usable.groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return rows.sparkSession.createDataFrame([], result), None, None
    distinct = shared_table(usable.filter(F.size("x") == most["length"]).select("x").distinct())
    model = fit(distinct, most["length"])
    project = _projected(model, components)
    learned = distinct.select(F.struct(F.lit(0).alias("of")).alias("row"), "x")
    error = identity_error(learned.transform(in_batches, project, StructType([learned.schema["row"], *_RESULT])))
    return usable.transform(in_batches, project, result), model, error
