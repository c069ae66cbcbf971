"""Exact top-k search by inner product over an impact-ordered index.

Vectors of whole numbers are indexed in blocks. Within a block every component is a posting, and
postings are grouped in segments by quantised impact (the bit length of the component). A search
adds up the segments from the highest impact down and keeps, for every query and vector, the
score so far and a bound on what is missing. It stops as soon as the bounds prove that only a few
vectors can still be among the best, and rescores exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
MEETING_BLOCKS = (16, 64)  # index blocks and query blocks that one group of a search holds
RESCORE_SHARE = 0.05  # proof is complete enough once so few of a block's vectors are possible


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or null if the vector is null or has an unusable one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _blocks(vectors: DataFrame, rows: int, salt: str) -> DataFrame:
    """Pack `vectors(vec_id, vector)` into rows of up to `rows` vectors each."""
    schema = "ids binary, width int, numbers binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def emit(table: pa.Table) -> pa.RecordBatch:
            ids = table.column("vec_id").to_numpy().astype(np.int64)
            numbers = _matrix(table.column("vector").combine_chunks())
            return pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([numbers.shape[1]], pa.int32()),
                 pa.array([numbers.astype(np.int64).tobytes()], pa.binary())], ["ids", "width", "numbers"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                for start in range(0, table.num_rows - rows + 1, rows):
                    yield emit(table.slice(start, rows))
                held = table.slice(table.num_rows // rows * rows).to_batches()
        if sum(b.num_rows for b in held):
            yield emit(pa.Table.from_batches(held))

    return materialise(vectors.select("vec_id", "vector").mapInArrow(pack, schema), salt)


def build_index(vectors: DataFrame) -> DataFrame:
    """Index every row of `vectors(vec_id, vector)`: one row per block.

    Postings are stored by segment, from the highest impact down: segments lists (impact, number
    of postings), and places and numbers hold the postings themselves.
    """
    schema = "ids binary, width int, numbers binary, impacts binary, sizes binary, places binary"

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, width, raw in zip(*(batch.column(c).to_pylist() for c in ("ids", "width", "numbers")), strict=True):
                numbers = np.frombuffer(raw, np.int64)
                impact = np.frexp(np.abs(numbers).astype(float))[1]
                places = np.argsort(-impact, kind="stable")[: np.count_nonzero(numbers)]
                impacts, sizes = np.unique(impact[places], return_counts=True)
                arrays = (impacts[::-1].astype(np.int64), sizes[::-1].astype(np.int64), places.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids], pa.binary()), pa.array([width], pa.int32()), pa.array([raw], pa.binary()),
                     *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["ids", "width", "numbers", "impacts", "sizes", "places"])

    return materialise(_blocks(vectors, BLOCK_ROWS, "top-k-blocks").mapInArrow(order, schema), "top-k-index")


def search_block(queries: np.ndarray, numbers: np.ndarray, segments: list[tuple[int, np.ndarray]], k: int) -> np.ndarray:
    """Which vectors of a block may be among the `k` best of which query, as a boolean matrix.

    segments holds (impact, places) from the highest impact down; components of impact i are
    below 2^i. Sums stay exact, as they are far below 2^53.
    """
    size = np.abs(queries).sum(axis=1, keepdims=True)
    so_far = np.zeros((len(queries), len(numbers)))
    possible = np.ones(so_far.shape, bool)
    flat = numbers.ravel()
    for at, (_, places) in enumerate(segments):
        part = np.zeros(flat.shape)
        part[places] = flat[places]
        so_far += queries @ part.reshape(numbers.shape).T
        missing = size * (2.0 ** segments[at + 1][0] if at + 1 < len(segments) else 0.0)
        if len(numbers) > k:
            least = np.partition(so_far - missing, len(numbers) - k, axis=1)[:, len(numbers) - k, None]
            possible = so_far + missing >= least
        if possible.mean() <= RESCORE_SHARE:
            break
    return possible


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest inner products of each query among all vectors but those with its own id.

    Both tables hold (vec_id, vector) with whole numbers. Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id. Rows with a null id or vector take no part. Shorter
    vectors count as filled up with zeros. Repeated rows of a vector each count as a candidate;
    repeated queries give one list. Empty tables give an empty result.

    Both sides are dealt to a grid: a row of it holds some index blocks, a column some query blocks.
    So a block is copied once per column or row, not once per block of the other side, and neither
    side is ever held as a whole. Both sides meet sorted: the copies of few queries look small on disk
    but would fill the driver's memory if they were sent to every task through it.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    index = build_index(vectors.where(usable))
    asked = _blocks(queries.where(usable).dropDuplicates(["vec_id"]).coalesce(8), QUERY_ROWS, "top-k-queries")
    count, parts = index.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = max(1, count // MEETING_BLOCKS[0], min(count, parts))
    columns = max(1, asked.count() // MEETING_BLOCKS[1])

    def dealt(blocks: DataFrame, own: str, own_size: int, other: str, other_size: int) -> DataFrame:
        """Each block in a place of its own side, copied to every place of the other."""
        return blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(own_size))).withColumn(other, F.explode(F.lit(list(range(other_size))).cast("array<bigint>")))

    met = dealt(asked, "column", columns, "row", rows).select(
        "row", "column", F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("numbers").alias("query_numbers"))
    pairs = dealt(index, "row", rows, "column", columns).join(met.hint("merge"), ["row", "column"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(cell["ids"], np.int64), np.frombuffer(cell["query_ids"], np.int64)
                width = min(cell["width"], cell["query_width"])
                whole = np.frombuffer(cell["numbers"], np.int64).reshape(len(ids), cell["width"]).astype(float)
                asked_for = np.zeros((len(query_ids), cell["width"]))
                asked_for[:, :width] = np.frombuffer(cell["query_numbers"], np.int64).reshape(len(query_ids), cell["query_width"])[:, :width]
                ends = np.cumsum(np.frombuffer(cell["sizes"], np.int64))
                places = np.split(np.frombuffer(cell["places"], np.int64), ends[:-1]) if len(ends) else []
                segments = list(zip(np.frombuffer(cell["impacts"], np.int64).tolist(), places, strict=True))
                # One more than k, as a query's own vector may be among them and is left out below.
                own = int(np.unique(ids, return_counts=True)[1].max())
                found = [np.zeros((0, 3), np.int64)]
                for q, members in enumerate(search_block(asked_for, whole, segments, k + own)):
                    chosen = np.flatnonzero(members & (ids != query_ids[q]))
                    scores = (whole[chosen] @ asked_for[q]).astype(np.int64)
                    best = np.lexsort((ids[chosen], -scores))[:k]
                    found.append(np.stack([np.full(len(best), query_ids[q]), ids[chosen][best], scores[best]], axis=1))
                rows = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
