"""Whitening of vectors: their main components, uncorrelated and of variance 1.

The covariance is summed up in the tasks. Its size is that of a vector squared, so its
greatest eigenpairs are found on the driver, by contour integration (see `feast`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.feast import greatest_eigenpairs
from casebook.session import stored

_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `part` (a flat array of fixed size) over all rows of `vectors`, added
    up in each task first and between tasks by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0), width))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "x"])

    rows = vectors.select("v").mapInArrow(run, f"i int, x {kind}").groupBy("i").agg(F.sum("x").alias("x"))
    return rows.orderBy("i").toArrow()["x"].to_numpy()


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n x - sums)^2 of every row, null where it exceeds a long."""
    size = ((n * x.astype(float) - sums) ** 2).sum(1)
    fits = size < 9.2e18
    exact = np.zeros(len(x), np.int64)
    exact[fits] = ((n * x[fits] - sums) ** 2).sum(1)
    return pa.array(exact, mask=~fits)


def whiten(vectors: DataFrame, k: int = 4, *, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on their `k` main components, each scaled to
    variance 1.

    Mean and covariance are those of the distinct vectors, so copies have no weight.
    One row for each vector and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (sum over the dimensions of
    (n x - sum of all x)^2, exact; null if it exceeds a long), whitened, explained (the component's
    share of the variance) and identity_error, the largest difference between the
    covariance of the whitened distinct vectors and the identity.

    Vectors that are null, empty or hold a null take no part, nor do those of another
    length than most distinct ones (the greater length, if two are as frequent). Components without variance are
    left out, so equal vectors or an empty table give no rows. Repeated rows and null
    ids are kept."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<bigint>").alias("v"))
    rows = rows.filter("size(v) > 0 AND NOT exists(v, x -> x IS NULL)")
    fit = stored(rows.select("v").distinct())
    usual = fit.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], _RESULT)
    width, n = usual
    same = F.size("v") == width
    fit = fit.filter(same)
    sums = _summed(fit, width, lambda x: x.sum(0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        y = x - mean
        return (y.T @ y).ravel()

    covariance = _summed(fit, width, products, "double").reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    variance, axes = greatest_eigenpairs(covariance, k)
    k = len(variance)
    if not k:
        return spark.createDataFrame([], _RESULT)
    scaled = axes / np.sqrt(variance)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.concatenate((w.sum(0), (w.T @ w).ravel()))

    found = _summed(fit, width, moments, "double") / n
    error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
    explained = variance / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, each = _matrix(batch.column(1), width), np.repeat(np.arange(len(batch)), k)
            times = lambda value, kind: pa.array(np.full(len(each), value, kind))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                times(n, np.int64), _deviation(x, n, sums).take(pa.array(each)), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(batch))), times(error, float)],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.filter(same).mapInArrow(project, _RESULT)
