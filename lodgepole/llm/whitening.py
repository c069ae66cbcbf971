"""Whitening: principal components of vectors, scaled to unit variance.

The covariance matrix is summed up on the executors. Its eigenvectors are first computed in 32 bits,
which is fast but rough, and then refined by the iteration of Ogita and Aishima. It needs only
matrix products, done here in extended precision, and doubles the number of right digits each time.
The iteration can't tell apart eigenvectors whose eigenvalues nearly coincide. Such clusters are
turned by solving the small eigenproblem of the space that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise
from lodgepole.llm.vector_codes import number_matrix

MAX_REFINEMENTS = 10


def _size(matrix: np.ndarray) -> float:
    """An upper bound of a symmetric matrix's largest eigenvalue in size."""
    return np.abs(matrix).sum(1).max(initial=0)


def _turn_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> None:
    """Solve the eigenproblem within each group of vectors whose eigenvalues lie within `gap` of the next."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(group) > 1:
            own, middle = vectors[:, group], values[group].mean()
            inner = own.T @ (matrix @ own - middle * own)
            scale = _size(inner) or 1
            turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1]
            vectors[:, group] = own @ turn


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    one, size = np.eye(len(matrix), dtype=np.longdouble), _size(exact)
    least, best = np.inf, (np.diag(exact), vectors)
    for _ in range(MAX_REFINEMENTS):
        askew = one - vectors.T @ vectors
        turned = vectors.T @ (exact @ vectors)
        turned = (turned + turned.T) / 2  # else close eigenvalues would magnify the rounding
        values = np.diag(turned) / (1 - np.diag(askew))
        error = _size(turned - np.diag(values)) + size * _size(askew)
        if error < least:  # turning a cluster may first raise it
            least, best = error, (values, vectors)
        if error <= 4 * len(matrix) * np.finfo(np.longdouble).eps * size:
            break
        gap = 2 * error
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= gap
        change = np.where(near, askew / 2, (turned + values[None, :] * askew) / np.where(near, 1, apart))
        vectors = vectors + vectors @ change
        _turn_clusters(exact, vectors, values, gap)
    values, vectors = best
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    return (values[order] * scale).astype(np.float64), vectors.astype(np.float64)


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of vectors of the table that `part` makes of one, added up on executors.

    Every task sends one table of a size that depends on the vectors' length alone.
    """
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = part(number_matrix(batch.column("x"), width))
            total = own if total is None else total + own
        if total is not None:
            total = np.atleast_2d(total).astype(dtype)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "totals"])

    def add(lines: pa.Table) -> pa.Table:
        total = np.sum(np.stack([line.values.to_numpy() for line in lines.column("totals")]), axis=0)
        return pa.table({"line": lines.column("line")[:1], "totals": pa.array([total])})

    schema = f"line long, totals array<{kind}>"
    found = rows.mapInArrow(run, schema).groupBy("line").applyInArrow(add, schema).orderBy("line").collect()  # one matrix
    return np.array([line.totals for line in found], dtype)


def _exact_deviations(numbers: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """The sum of (count * x - sums)^2 of every row, exact however large it gets."""
    kind = pa.decimal128(38, 0)
    largest = count * int(np.abs(numbers).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * len(sums) < 1 << 63:
        return pa.array(((count * numbers - sums) ** 2).sum(1)).cast(kind)
    return pa.array([Decimal(sum((count * x - s) ** 2 for x, s in zip(row, sums.tolist(), strict=True))) for row in numbers.tolist()], kind)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project every row of `vectors(vec_id, vector)` onto the leading principal components.

    vector is a list of whole numbers. Mean and covariance are those of the distinct vectors, so
    copies carry no extra weight. Returns a row per input row and component, from 1 on by falling
    variance: vec_id, component, n (distinct vectors), deviation (squared distance from the mean
    times n squared, exact), whitened (the projection, scaled to variance 1), explained (the
    component's share of the variance) and identity_error (by how much the covariance of all
    whitened columns departs from the identity at most).

    Rows without a vector are dropped, repeated ids each give their rows. Shorter vectors are filled
    up with zeros. A component without variance gives a null whitened value and does not count in
    identity_error. An empty table gives an empty result. Other columns are ignored.
    """
    rows = vectors.where("vector is not null").select("vec_id", F.col("vector").alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    rows = materialise(rows.withColumn("x", F.when(F.size("x") < width, F.concat("x", missing)).otherwise(F.col("x"))), "whitening-rows")
    distinct = materialise(rows.select("x").distinct(), "whitening-distinct")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    count = distinct.count()
    if not count or not width:
        return vectors.sparkSession.createDataFrame([], schema)

    sums = _summed(distinct, width, lambda x: x.sum(0), "long")[0]
    mean = sums / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, width, products, "double") / count
    values, directions = refined_eigenvectors(covariance)
    k = min(components, width)
    spread = np.trace(covariance)
    real = values[:k] > 1e-12 * spread
    scaled = directions[:, :k][:, real] / np.sqrt(values[:k][real])

    def check(x: np.ndarray) -> np.ndarray:
        own = (x - mean) @ scaled
        return own.T @ own

    error = float(np.abs(_summed(distinct, width, check, "double") / count - np.eye(real.sum())).max()) if real.any() else 0.0
    explained = values[:k] / spread if spread > 0 else np.zeros(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = number_matrix(batch.column("x"), width)
            whitened = np.full((len(x), k), np.nan)
            whitened[:, real] = (x - mean) @ scaled
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), count)),
                 _exact_deviations(x, count, sums).take(pa.array(each)), pa.array(whitened.ravel(), from_pandas=True),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)
