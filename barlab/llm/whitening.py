"""Whitening of embeddings: rotate and scale them so that their leading
directions of variance become uncorrelated, each with variance one.

The covariance matrix is never built.  A pass over the stored vectors
multiplies it by a few columns at once: every task adds up its rows' share of
``X'(XQ)``, centred first, and Spark adds the shares.  Between passes, the
driver only holds those columns.  A Chebyshev polynomial of the covariance,
built up pass by pass, damps all directions below the wanted ones; QR and a
Rayleigh-Ritz step then give the components, until their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, stored

ship_with_tasks(__name__)

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000
# Columns carried beside the wanted ones; more of them need fewer passes.
SPARE = 32
# Residuals, relative to the largest eigenvalue, that end the search: at once,
# or when they no longer fall.
CERTIFIED, ACCEPTED = 1e-15, 1e-11
LARGEST_DEGREE, LARGEST_GROWTH, ROUNDS = 12, 1e10, 200
# Directions with less than this share of the largest variance are rounding.
LEAST_VARIANCE = 1e-12


def whole_vectors(table: DataFrame, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and ``x``: every component c as ``floor(steps * c) + offset``.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those that are not of the most frequent length (of equally frequent
    ones, the longest).  Components must stay below 2**40.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = table.filter(finite)
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + offset)
    return usable.filter(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", x.alias("x"))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """The sum of ``share(rows)`` over all vectors: a matrix with ``columns``
    columns whose size does not depend on the number of vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(share(rows_of(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.select("x").mapInArrow(add_up, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return cells.sort_by("cell")["total"].to_numpy().reshape(-1, columns)


class Centre:
    """The exact mean of whole-number vectors, as a whole part and a rest of
    at most one half, so that centring loses no digits."""

    def __init__(self, sums: np.ndarray, n: int):
        self.n = n
        self.whole = (2 * sums + n) // (2 * n)
        self.rest = sums - n * self.whole

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sum)**2`` of every row; none where it
        exceeds a long."""
        scaled = self.n * (x - self.whole) - self.rest
        if scaled.size and int(np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2**63:
            exact = (scaled.astype(object) ** 2).sum(axis=1)
            return [int(v) if v < 2**63 else None for v in exact]
        return (scaled**2).sum(axis=1).tolist()


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, spare: int = SPARE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors of a
    symmetric matrix without negative eigenvalues, of which only the product
    ``times(columns)`` is known."""
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, wanted + spare))))[0]
    before = math.inf
    for _ in range(ROUNDS):
        product = times(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        largest = max(values[0], 0.0)
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        if residual <= CERTIFIED * largest or (residual <= ACCEPTED * largest and residual > before / 2):
            return values[:wanted], q[:, :wanted]
        before = residual
        # Damp the eigenvalues from 0 to the smallest one that is carried.
        half = max(values[-1], LEAST_VARIANCE * largest) / 2
        degree = int(min(LARGEST_DEGREE, max(1, math.log(LARGEST_GROWTH) // math.acosh(max(largest / half - 1, 1 + 1e-9)))))
        last, now = q, product / half - q
        for _ in range(degree - 1):
            last, now = now, 2 * (times(now) / half - now) - last
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError(f"components not certified after {ROUNDS} rounds: residual {residual}")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs, all of one length.
    Mean and covariance are those of the distinct vectors, so repeated ones do
    not weigh more; every row is returned all the same.  Returns, for each row
    and component (numbered from 1 by falling variance): ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (exact sum of
    ``(n * x - sum)**2``, null if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the measured covariance of
    the whitened distinct vectors and the identity).  There are at most
    ``components`` components, fewer if the vectors span fewer directions, so
    an empty table and one with equal vectors only have no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x"))
    distinct = stored(vectors.select("x").distinct())
    n = distinct.count()
    width = len(distinct.first()["x"]) if n else 0
    if n < 2 or not width:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = Centre(summed(distinct, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0], n)

    def times(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            rows = centre.centred(x)
            return rows.T @ (rows @ columns)

        return summed(distinct, share, columns.shape[1]) / n

    variance = summed(distinct, lambda x: np.array([[(centre.centred(x) ** 2).sum()]]), 1)[0, 0] / n
    values, axes = leading_eigenvectors(times, width, min(components, width))
    kept = values > LEAST_VARIANCE * values[0]
    scaled, explained = axes[:, kept] / np.sqrt(values[kept]), values[kept] / variance

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = centre.centred(x) @ scaled
        return rows.T @ rows

    error = float(np.abs(summed(distinct, covariance, len(explained)) / n - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch)
                whitened = pa.array(list(centre.centred(x) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(centre.deviation(x), pa.int64()), whitened], ["vec_id", "deviation", "whitened"])

    found = vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*(F.lit(float(e)) for e in explained))
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of all of the folder's embeddings."""
    return whiten(whole_vectors(read_table(spark, folder, "embeddings")))
