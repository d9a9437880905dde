"""Whitening of vectors: projection on their principal components, each scaled to unit variance.

Components become whole numbers, so that the scatter matrix is exact whatever the number and
order of rows. Its size depends on the vectors' length alone; every pass over the rows runs as
Spark tasks that send one sum per pair of components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.charpoly import FRACTION, characteristic_polynomial, eigenvectors, greatest_roots
from claimlake.llm.vectors import matrix, sound_vectors

EXACT = 2**53


def whiten(
    vectors: DataFrame, components: int = 32, scale: float = 64.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    Entries count as floor(scale * x), for sizes up to 2^50. Components are numbered from 1 by
    falling variance; those without variance have no rows, so equal vectors, a single one or an
    empty table give none. `deviation` is the exact sum of (n * x - total)^2 over all dimensions,
    `explained` a component's share of all variance, and `identity_error` how far the covariance of
    all returned values lies from the identity, measured on the rows. Rows that sound_vectors
    leaves out take no part. Repeated ids, NULL ones too, are rows of their own; other columns
    play no part.
    """
    spark = vectors.sparkSession
    rows, length, _ = sound_vectors(vectors, id_column, vector_column)
    names = f"{id_column}, component, n, deviation, whitened, explained, identity_error"
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    count, totals, scatter = _scatter(rows, length, scale) if length else (0, [], [])
    roots = greatest_roots(characteristic_polynomial(spark, scatter), components) if any(map(any, scatter)) else []
    if not roots:
        return spark.createDataFrame([], schema + ", identity_error double").toDF(*names.split(", "))
    spread = np.array([r / 2**FRACTION for r in roots])
    trace = sum(scatter[i][i] for i in range(length))
    explained = spread / float(trace)
    # Rows enter as n * x - total; dividing by n turns both them and the roots' square into those of x.
    basis = eigenvectors(scatter, roots) / np.sqrt(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            centred = _times(_whole(matrix(batch["vector"], length), scale), count) - np.array(totals)
            yield batch["id"], centred, centred.astype(float) @ basis

    def spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(roots) + 1, len(roots)))
        for _, _, values in project(batches):
            sums += np.vstack([values.T @ values, values.sum(0)])
        yield from _cells(sums.tolist(), pa.float64())

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, centred, values in project(batches):
            places = pa.array(np.repeat(np.arange(len(ids)), len(roots)))
            columns = [
                ids.take(places),
                pa.array(np.tile(np.arange(1, len(roots) + 1, dtype=np.int32), len(ids))),
                pa.array(np.full(len(places), count)),
                _squares(centred).take(places),
                pa.array(values.ravel()),
                pa.array(np.tile(explained, len(ids))),
            ]
            yield pa.record_batch(columns, ["id", "component", "n", "deviation", "whitened", "explained"])

    sums = _summed(rows.mapInArrow(spreads, "i int, j int, value double"), (len(roots) + 1, len(roots)))
    means = np.array(sums[-1]) / count
    error = np.abs(np.array(sums[:-1]) / count - np.outer(means, means) - np.eye(len(roots))).max()
    return rows.mapInArrow(results, schema).withColumn("identity_error", F.lit(float(error))).toDF(*names.split(", "))


def _scatter(rows: DataFrame, length: int, scale: float) -> tuple[int, list[int], list[list[int]]]:
    """The number of rows, each dimension's total, and n^2 times the covariance matrix, all exact."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), dtype=object)
        for batch in batches:
            whole = _whole(matrix(batch["vector"], length), scale)
            whole = np.hstack([whole, np.ones((len(whole), 1), whole.dtype)])
            small = len(whole) * int(np.abs(whole).max(initial=0)) ** 2 < EXACT
            products = (f := whole.astype(float)).T @ f if small else (o := whole.astype(object)).T @ o
            total = total + (products.astype(np.int64) if small else products).astype(object)
        cells = [[Decimal(int(x)) for x in row] for row in total]
        yield from _cells(cells, pa.decimal128(38, 0))

    found = _summed(rows.mapInArrow(sums, "i int, j int, value decimal(38,0)"), (length + 1, length + 1))
    found = [[int(x) for x in row] for row in found]
    count, totals = found[length][length], found[length][:length]
    return count, totals, [[count * found[i][j] - totals[i] * totals[j] for j in range(length)] for i in range(length)]


def _cells(table: list[list], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    places = [(i, j) for i, row in enumerate(table) for j in range(len(row))]
    values = [value for row in table for value in row]
    i, j = (pa.array(p, pa.int32()) for p in zip(*places))
    yield pa.record_batch([i, j, pa.array(values, kind)], ["i", "j", "value"])


def _summed(cells: DataFrame, shape: tuple[int, int]) -> list[list]:
    """The sum of all tasks' tables, cell by cell."""
    found = {(r.i, r.j): r.value for r in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    return [[found[i, j] for j in range(shape[1])] for i in range(shape[0])]


def _whole(values: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(values * scale).astype(np.int64)


def _times(whole: np.ndarray, count: int) -> np.ndarray:
    """whole * count, in Python's numbers where long ones would overflow."""
    fits = 2 * int(np.abs(whole).max(initial=0)) * count < 2**62
    return whole * count if fits else whole.astype(object) * count


def _squares(centred: np.ndarray) -> pa.Array:
    """Each row's sum of squares, exact."""
    largest = max(map(abs, (centred.max(), centred.min()))) if centred.size else 0
    if int(largest) ** 2 * centred.shape[1] < 2**63:
        return pa.array((centred.astype(np.int64) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(x)) for x in (centred.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
