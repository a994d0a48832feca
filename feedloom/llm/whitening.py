"""Whiten embeddings along their principal components, found by shifted Cholesky QR.

The centred vectors, taken as the rows of a tall matrix, are orthogonalised: every pass
over them sums the products of their columns, and the Cholesky factor of these sums is
the triangle that makes the columns orthogonal. One pass loses half of the digits, so
the pass is repeated on what triangular solves with the factors so far make of the rows,
until the columns are orthogonal to double precision. The first passes shift the diagonal,
which keeps badly conditioned sums positive definite. The factors multiply to one small
triangle ``R`` whose singular vectors and values are those of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: ``floor(SCALE * entry) + OFFSET``, cut at ``MOST`` either way.
SCALE, OFFSET = 1024, 100_000
MOST = float(1 << 40)

#: Components that are kept.
COMPONENTS = 8

#: Largest entry by which the products of orthogonal columns may differ from the identity.
ORTHOGONAL = 1e-12

#: A column whose squares add up to no more than this after a pass is made up of the others.
VANISHED = 1e-10

#: Passes at most; four are enough unless columns depend on each other.
PASSES = 12

_UNIT = np.finfo(np.float64).eps / 2


@dataclass
class Whitening:
    """What whitening needs to know: the vectors' number and sums, and their components with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None

    @property
    def explained(self) -> list[float | None]:
        return [float(v / self.total) if self.total else None for v in self.variances]


def is_complete(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _whole_numbers(column: pa.Array) -> np.ndarray:
    entries = np.asarray(column.flatten()).astype(np.float64)
    return (np.floor(np.clip(SCALE * entries, -MOST, MOST)).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, rounded once: the difference is taken in whole numbers."""
    mean, rest = np.divmod(sums, n)
    return (x - mean) - rest / n


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            total = _whole_numbers(batch.column(0)).sum(axis=0) + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])


def _products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, triangle: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of the columns that are left when ``triangle`` is divided out of the centred rows."""
    total = np.zeros((len(sums), len(sums)))
    for batch in batches:
        rows = np.linalg.solve(triangle.T, _centred(_whole_numbers(batch.column(0)), n, sums).T)
        total += rows @ rows.T
    yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["place", "value"])


def _added(vectors: DataFrame, run, kind: str) -> np.ndarray:
    """The arrays that ``run`` makes of each task's vectors, added up. Their length depends on a vector's alone."""
    rows = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = rows.toArrow().sort_by("place")
    return np.asarray(found["value"])


def learn(vectors: DataFrame) -> Whitening | None:
    """Components and variances of ``vectors(vector)``, which are complete and of one length; None if there are none."""
    n = vectors.count()
    if not n:
        return None
    sums = _added(vectors, _sums, "long")
    d = len(sums)
    gram = lambda r: _added(vectors, partial(_products, n=n, sums=sums, triangle=r), "double").reshape(d, d)
    triangle = np.eye(d)
    for turn in range(PASSES):
        products = gram(triangle)
        size = np.linalg.norm(products, 2)
        if not size:
            break
        found = np.diag(products)
        live, gone = found > 0.5, found <= (VANISHED if turn else 0.0)
        off = np.abs(products - np.diag(live.astype(float))).max()
        if off <= ORTHOGONAL:
            break
        shift = 11 * (n * d + d * (d + 1)) * _UNIT * size
        shifts = np.where(gone, size, np.where(live & (off < 0.5), 0.0, shift))
        triangle = np.linalg.cholesky(products + np.diag(shifts)).T @ triangle
    # What has vanished is no part of the vectors, whatever shifts have left of it in the triangle.
    triangle = triangle * ((np.diag(products) > 0.5) & (size > 0))[:, None]
    _, values, components = np.linalg.svd(triangle)
    variances = values**2 / n
    found = values > values[0] * d * _UNIT * 4
    variances[~found] = 0.0
    some = components[:COMPONENTS][found[:COMPONENTS]].T
    error = None
    if some.size:
        # The last products were taken of the rows themselves, so they show how well these are whitened.
        turn = triangle @ some / values[: some.shape[1]]
        error = float(np.abs(turn.T @ products @ turn - np.eye(some.shape[1])).max())
    return Whitening(n, sums, components[:COMPONENTS].T, variances[:COMPONENTS], float(variances.sum()), error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """``sum((n * x - sums) ** 2)`` of each row, null if it does not fit 64 bits."""
    about = ((x.astype(np.float64) * n - sums) ** 2).sum(axis=1)
    if n * float(np.abs(x).max(initial=0)) < 2**62 and about.max(initial=0) < 2**62:
        return ((x * n - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((int(a) * n - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of each row of ``vectors(vec_id, vector)``.

    ``whitened`` has an entry for each component: how far the vector lies from the mean
    along it, in standard deviations. It is null for a component without variance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = model.variances == 0
        for batch in batches:
            x = _whole_numbers(batch.column(1)).reshape(len(batch), len(model.sums))
            along = _centred(x, model.n, model.sums) @ model.components / np.sqrt(np.where(flat, 1.0, model.variances))
            entries = pa.array(along.reshape(-1), mask=np.tile(flat, len(batch)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(flat)), entries)
            deviations = pa.array(_deviations(x, model.n, model.sums), pa.int64())
            yield pa.record_batch([batch.column(0), deviations, lists], names=["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whitened_components(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Every vector of ``embeddings(vec_id, <column>)`` on up to ``COMPONENTS`` components, one row each.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    Rows whose vector is null, empty or holds null or infinite entries or NaN are left
    out, as are those of another length than most (the longer one if two are as common).
    Repeated rows count each time, a null vec_id stays, other columns are ignored, and a
    table without vectors gives no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col(column).alias("vector")).where(is_complete(F.col("vector")))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        vectors = vectors.where(F.size("vector") == lengths["length"])
    model = learn(vectors.select("vector"))
    if model is None:
        return embeddings.sparkSession.createDataFrame([], ROWS)
    explained = F.lit(model.explained).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).cast("int").alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error).cast("double").alias("identity_error"),
        )
    )


ROWS = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
