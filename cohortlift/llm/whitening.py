"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded down to 256ths, so vectors are exact and equal ones count once in the fit.
Spark sums the scatter of the centred vectors over blocks of rows; what reaches the driver is one
square matrix as wide as a vector.  Its Cholesky factor with pivots L, V = P L L' P', has the
square roots of V's eigenvalues as singular values, and one-sided Jacobi rotations find them from
L itself: rotated until all are orthogonal, the factor's columns have those lengths, and the
components are the columns at unit length.  V is never multiplied again, so small eigenvalues
keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, FloatType, StructField, StructType

from cohortlift.config import cut_lineage

STEPS = 256  # to the unit
ROWS = 1024  # vectors multiplied at once
LONG_END = 2.0**63


def pivoted_cholesky(v: np.ndarray, tolerance: float = 1e-14) -> np.ndarray:
    """L with V = L L' for a positive semidefinite V, as many columns as V has rank.

    The largest remaining diagonal entry is the pivot of each step, so what is left when it falls
    to ``tolerance`` of the first is rounding.  Rows stay in V's order: L is triangular in the
    order of its pivots.
    """
    factor, left = np.zeros(v.shape), v.diagonal().copy()
    enough = tolerance * left.max(initial=0.0)
    for k in range(len(v)):
        pivot = int(left.argmax())
        if left[pivot] <= enough:
            return factor[:, :k]
        open_rows = left > -np.inf
        column = (v[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_rows, k] = column[open_rows]
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf
    return factor


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns after plane rotations that make every two of them orthogonal, longest first.

    Each sweep meets all pairs once, in rounds of pairs without a column in common.
    """
    a, k = factor.copy(), factor.shape[1]
    tolerance = np.finfo(float).eps * len(a)
    order = np.arange(k + k % 2)  # an odd column out rests for a round
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            both = (p < k) & (q < k)
            p, q = p[both], q[both]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > tolerance * np.sqrt(xx * yy)
            turned = turned or bool(turn.any())
            slope = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1.0), 0.0)
            t = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            c = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = c * (x - t * y), c * (t * x + y)
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def rounded(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, str]:
    """``key`` and ``cells`` for rows whose vector is neither null nor has null or non-finite
    entries: its entries rounded down to 256ths, packed, and their numpy type.  A rounded float is
    a float again, so vectors keep their size."""
    rows = vectors.select(F.col(key), F.col(vector))
    kind = "<f4" if rows.schema[vector].dataType.elementType == FloatType() else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])[ends]
            cells = (np.floor(STEPS * np.where(np.isfinite(values), values, 0.0)) / STEPS + 0.0).astype(kind)
            offsets = pa.py_buffer((ends * cells.itemsize).astype(np.int64))
            packed = pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(cells)]).cast(pa.binary())
            keep = pa.array((np.diff(odd) == 0) & column.is_valid().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], [key, "cells"]).filter(keep)

    return rows.mapInArrow(pack, StructType([rows.schema[key], StructField("cells", BinaryType())])), kind


def _steps(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[np.ndarray]:
    """Matrices of up to ROWS vectors, in whole steps."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            cells = batch.column("cells").slice(start, ROWS).to_pylist()
            yield np.frombuffer(b"".join(cells), kind).reshape(len(cells), -1) * float(STEPS)


def _summed(fit: DataFrame, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``fit`` of what ``of`` gives for a matrix of them: matrices of one shape,
    added up line by line by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(of, _steps(batches, kind)), 0.0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["line", "part"])

    lines = fit.mapInArrow(partial, "line int, part array<double>")
    sums = lines.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total"))
    return np.array([row.total for row in sums.orderBy("line").collect()])


def _whole_sums(fit: DataFrame, kind: str) -> np.ndarray:
    """The sum of all vectors, in whole steps: added as whole numbers, so no entry is rounded."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.astype(np.int64).sum(0) for x in _steps(batches, kind)), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "part"])

    places = fit.mapInArrow(partial, "place int, part long")
    sums = places.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    # What exceeds a long wraps around, as the arithmetic of the deviations does.
    return np.array([int(row.total) % 2**64 for row in sums.orderBy("place").collect()], np.uint64).astype(np.int64)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """The first ``components`` whitened components of each row's vector.

    Returns ``key``, component (from 1), n (distinct vectors fitted), deviation (n squared times the
    squared distance from the mean, in steps; null where it exceeds a long), whitened, explained
    (the component's share of all variance) and identity_error (how far the covariance of the
    whitened fit is from the identity, at most).

    Rows without a vector, or with null or non-finite entries, are left out, and so are vectors of
    another length than the commonest (the longest of equals).  Repeated rows are returned as often
    as they come but fitted once.  Components without variance are not returned, so a table
    without rows, or with one distinct vector, has no result.  Other columns are ignored.
    """
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows, kind = rounded(vectors, key, vector)
    lengths = rows.groupBy(F.length("cells").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.length("cells") == lengths["size"])
    fit = cut_lineage(rows.select("cells").distinct())
    n = fit.count()
    sums = _whole_sums(fit, kind)
    total = _summed(fit, kind, lambda x: x.sum(0, keepdims=True))[0]
    mean = total / n
    v = _summed(fit, kind, lambda x: (x - mean).T @ (x - mean)) / n
    columns = jacobi_columns(pivoted_cholesky(v))[:, :components]
    spread = np.linalg.norm(columns, axis=0)
    if not len(spread):
        return spark.createDataFrame([], schema)
    project = columns / spread**2  # unit components over the square root of their eigenvalues
    explained = spread**2 / v.trace()
    centre = _summed(fit, kind, lambda x: ((x - mean) @ project).sum(0, keepdims=True))[0] / n

    def scatter(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ project - centre
        return white.T @ white

    error = float(np.abs(_summed(fit, kind, scatter) / n - np.eye(len(spread))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = next(_steps([part], kind))
                white = (x - mean) @ project
                # Long arithmetic wraps around, and is exact wherever the result fits.
                off = n * x.astype(np.int64) - sums
                fits = ((n * x - total) ** 2).sum(1) < LONG_END * (1 - 1e-9)
                k = len(spread)
                again = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(again)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(again), n)),
                        pa.array((off * off).sum(1)[again], mask=~fits[again]),
                        pa.array(white.ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(len(again), error)),
                    ],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``whiten`` for every row of ``<sf_dir>/embeddings.parquet``."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
