"""Compression of vectors into short codes by product quantisation, with a pivot-based search.

Vectors of whole numbers are cut into equal parts, and every part is replaced by the number of the
nearest entry of a small codebook. The codebooks are learnt by rounds of assignment and averaging.

The nearest entry is found as LAESA does it. A few fixed pivots are chosen for each part, and the
distance of every vector's part to them is computed once and stored. In each round only the
distances from the pivots to the current entries are new. By the triangle inequality, the
difference of two such distances is a lower bound for the distance of part and entry. Entries
are tried in the order of their bounds, and exact distances are computed only until no bound is
below the best one found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.llm.common import materialise

PIVOTS = 4
SLACK = 1e-6  # stored distances are rounded to 32 bits


def number_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of `width`, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    return np.sqrt(((points[:, None, :] - pivots[None, :, :]) ** 2).sum(2))


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Pivots that lie far apart: each is the entry with the largest distance to those before it."""
    between = _distances(entries, entries)
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(np.argmax(between[:, chosen].min(1))))
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties to the lower index) and its squared distance."""
    bound = np.zeros((len(points), len(entries)))
    for own, other in zip(to_pivots.T, _distances(pivots, entries), strict=True):
        np.maximum(bound, np.abs(own[:, None] - other) - SLACK * (own[:, None] + other), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    rows = np.arange(len(points))
    for turn in range(len(entries)):
        entry = order[rows, turn]
        open_ = bound[rows, entry] ** 2 <= best[rows]
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        distance = ((points[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], entry[better]
    return index, best


class Codebooks:
    """The entries of every part, and the pivots that were chosen at the start."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # part, entry, position within the part
        self.pivots = np.array([choose_pivots(own) for own in entries]) if entries.size else entries

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.reshape(len(vectors), *self.entries.shape[::2]).transpose(1, 0, 2)

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([_distances(own, pivots) for own, pivots in zip(self.cut(vectors), self.pivots, strict=True)], 1)

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of a batch's vectors, their nearest entries and squared distances, all by part."""
        count, _, width = self.entries.shape
        parts = self.cut(number_matrix(batch.column("vector"), count * width))
        stored = np.frombuffer(b"".join(batch.column("pivot_distances").to_pylist()), np.float32).astype(np.float64)
        stored = stored.reshape(parts.shape[1], count, -1)
        found = [nearest_entries(parts[k], stored[:, k], self.entries[k], self.pivots[k]) for k in range(count)]
        return parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _totals(points: DataFrame, books: Codebooks) -> np.ndarray:
    """Number and sum of the parts assigned to each entry: one row per entry, the number last."""
    count, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((count, size, width + 1), np.int64)
        for batch in batches:
            parts, index, _ = books.assign(batch)
            for k in range(count):
                np.add.at(out[k], index[k], np.column_stack([parts[k], np.ones(len(parts[k]), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["place", "total"])

    out = np.zeros(books.entries.shape[:2] + (width + 1,), np.int64)
    sums = points.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()  # one codebook
    for row in sums:
        out.flat[row.place] = row.total
    return out


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Encode every row of `vectors(vec_id, vector)`, where vector is a list of whole numbers.

    Returns the rows with code (the entry of each part, counted from 0) and error (the squared
    distances summed over the parts) added, and the codebooks (part, entry, position). Codebooks
    start as the parts of the vectors with the smallest ids, and entries that nothing is assigned
    to stay as they are. Averages are rounded down.

    Rows without a vector are dropped. Shorter vectors are filled up with zeros, as are all of them
    if their length can't be divided by `parts`. Of repeated ids the smaller vector comes first.
    Fewer rows than entries give smaller codebooks, and an empty table an empty result. Other
    columns are kept, but columns named code, error or pivot_distances are replaced. Components
    must stay below 2^28 in size, so that squared distances are exact.
    """
    added = ("code", "error", "pivot_distances")
    rows = vectors.drop(*added).where("vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width += -width % parts
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    start = np.zeros((len(first), width), np.int64)
    for k, row in enumerate(first):
        start[k, : len(row.vector)] = row.vector
    books = Codebooks(start.reshape(len(first), parts, width // parts).transpose(1, 0, 2))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = books.pivot_distances(number_matrix(batch.column("vector"), width)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([own.tobytes() for own in far], pa.binary())], [*batch.schema.names, "pivot_distances"])

    kept = list(rows.schema.fields)
    points = materialise(rows.mapInArrow(measure, T.StructType([*kept, T.StructField("pivot_distances", T.BinaryType())])), "vector-parts")
    if first:
        for _ in range(rounds):
            totals = _totals(points.select("vector", "pivot_distances"), books)
            used = totals[..., -1:] > 0
            books.entries = np.where(used, totals[..., :-1] // np.maximum(totals[..., -1:], 1), books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, error = books.assign(batch)
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(index.T.astype(np.int32)), pa.list_(pa.int32())), pa.array(error.sum(0))], [*(f.name for f in kept), "code", "error"])

    out = T.StructType([*kept, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return points.mapInArrow(encode, out), books.entries
