"""Removal of long byte strings that occur more than once in a corpus.

A suffix array puts equal strings next to each other. This one is built by a distributed
difference cover. The cover is a set of remainders such that any two places of two texts, moved
right together by less than one period, both land on sampled places. So it is enough to sort the
sampled suffixes first:

1. Every sampled suffix is named by a triple of names, those of three blocks that cover the bytes
   two copies must share from there on. Sorted names that stand next to each other and are equal
   are copies. As the strings have a fixed length, naming the triples once is deep enough.
2. The remaining suffixes are merged in, but only those within one period before a sampled suffix
   that has a copy: no other can begin a repeated string. They are named by triples that cover the
   whole string, sorted, and compared with their neighbours.

Names are 64-bit hashes of the bytes; those of whole strings carry 32 bits more, so that different
strings don't meet by chance in a very large corpus. Tasks sort one range of names each, and a name that fills a
whole range has been reduced to one entry per block of texts before. Texts are stored in blocks,
bucketed by block, so that answers return to them without another shuffle of the texts. Exact copies of
a text are recognised by a digest, and only one of them is sorted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise
from lodgepole.sources.workspace import new_run_dir

# Difference covers by period: every remainder is a difference of two members.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
BLOCK_BYTES = 2 << 20
GROUP_BYTES = 64 << 20
RANGE_NAMES = 4 << 20  # at most about so many names are sorted by one task
STEP = 1 << 19
MAX_BUCKETS = 100_000
BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def triple_names(text: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Name the `width` bytes from each of the sorted places by the names of three blocks of them.

    Returns the names and 32 more bits that are mixed from the same blocks in another way.
    """
    third = -(-width // 3)
    out, more = np.empty(len(places), np.uint64), np.empty(len(places), np.uint32)
    powers = _powers(BASE, STEP + width + 1)
    inverse = _powers(pow(BASE, -1, 1 << 64), STEP + width + 1)
    for start in range(0, len(text), STEP):
        low, high = np.searchsorted(places, [start, start + STEP])
        if low == high:
            continue
        piece = text[start : start + STEP + width]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_CODES[piece] * powers[: len(piece)], out=sums[1:])
        name, other = np.zeros(high - low, np.uint64), np.zeros(high - low, np.uint64)
        for offset in (0, (width - third) // 2, width - third):
            at = places[low:high] - start + offset
            block = (sums[at + third] - sums[at]) * inverse[at]
            name = _mixed(name * np.uint64(3) + block)
            other = _mixed(other * np.uint64(5) + (block ^ np.uint64(BASE)))
        out[low:high], more[low:high] = name, other >> np.uint64(32)
    return out, more


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[k], starts[k] + 1, ... (sizes[k] of them), one run after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Block:
    """Some texts one after another, and which of their strings are still to be compared."""

    def __init__(self, lengths: list[int], text: pa.Buffer, copies: list | None, length: int):
        self.text, self.length = np.frombuffer(text, np.uint8), length
        self.sizes = np.array(lengths, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.copied = np.zeros(len(self.sizes), bool)
        later = np.zeros(len(self.sizes), bool)
        for copy in copies or []:
            self.copied[copy["place"]] = True
            later[copy["place"]] = copy["later"]
        self.live = np.flatnonzero((self.sizes >= length) & ~later)
        self.period = max((v for v in COVERS if 3 * v <= length), default=3)
        self.shared = length - self.period + 1  # what two copies share from a sampled place on

    def sampled(self) -> np.ndarray:
        """Sampled places from which enough bytes follow, in order."""
        cover = np.array(COVERS[self.period])
        found = [np.zeros(0, np.int64)]
        for start, size in zip(self.starts[self.live], self.sizes[self.live], strict=True):
            places = np.add.outer(np.arange(0, size, self.period), cover).ravel()
            found.append(start + places[: np.searchsorted(places, size - self.shared, "right")])
        return np.concatenate(found)

    def merged(self, copies: np.ndarray) -> np.ndarray:
        """The places that can begin a repeated string, given the sampled places with copies."""
        text = np.searchsorted(self.starts, copies, "right") - 1
        low = np.maximum(copies - self.period + 1, self.starts[text])
        high = np.minimum(copies, self.starts[text] + self.sizes[text] - self.length) + 1
        low = np.maximum(low, np.concatenate([[0], np.maximum.accumulate(high)[:-1]])[: len(low)])
        return _spread(low, np.maximum(high - low, 0))

    def spans(self, repeated: np.ndarray) -> list[list[tuple[int, int]]]:
        """Per text, the maximal runs of bytes that the strings from the repeated places cover."""
        out: list[list[tuple[int, int]]] = [[] for _ in self.sizes]
        for k in np.flatnonzero(self.copied):
            out[k] = [(0, int(self.sizes[k]))]
        if len(repeated):
            text = np.searchsorted(self.starts, repeated, "right") - 1
            opens = np.concatenate([[True], (np.diff(repeated) > self.length) | (np.diff(text) > 0)])
            firsts = np.flatnonzero(opens)
            lasts = np.concatenate([firsts[1:], [len(repeated)]]) - 1
            for k, a, b in zip(text[firsts], repeated[firsts], repeated[lasts], strict=True):
                if not self.copied[k]:
                    start = self.starts[k]
                    out[k].append((int(a - start), int(b - start) + self.length))
        return out


class Names:
    """The distinct names of a block in order, dealt out by ranges, and the answers that return."""

    def __init__(self, names: np.ndarray, ranges: int, more: np.ndarray | None = None):
        self.names, first, self.inverse, self.counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        self.more = None if more is None else more[first]
        edges = np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)
        self.bounds = np.append(np.searchsorted(self.names, edges), len(self.names))

    def parts(self) -> Iterator[tuple[int, bytes, bytes | None]]:
        """The names of each range. Their first bytes, which hardly differ, stand together to compress well."""
        for k in np.flatnonzero(np.diff(self.bounds)):
            own = slice(self.bounds[k], self.bounds[k + 1])
            yield int(k), self.names[own].view(np.uint8).reshape(-1, 8).T.tobytes(), None if self.more is None else self.more[own].tobytes()

    def repeated(self, answers: list) -> np.ndarray:
        """For every name given, whether it occurs again, here or in another block."""
        found = self.counts > 1
        for answer in answers:
            low, high = self.bounds[answer["range"]], self.bounds[answer["range"] + 1]
            found[low:high] |= np.unpackbits(np.frombuffer(answer["marks"], np.uint8), count=high - low).astype(bool)
        return found[self.inverse]


def _compare_neighbours(rows: pa.Table) -> pa.Table:
    """Sort the names of one range and mark, for every block, those that another block has too."""
    parts = [np.frombuffer(raw.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for raw in rows.column("names")]
    sizes = np.array([len(part) for part in parts])
    names = np.concatenate(parts)
    order = np.argsort(names)
    names = names[order]
    equal = names[1:] == names[:-1]
    if rows.column("more").null_count == 0:
        more = np.concatenate([np.frombuffer(raw.as_buffer(), np.uint32) for raw in rows.column("more")])[order]
        equal &= more[1:] == more[:-1]
    marks = np.zeros(len(names), bool)
    marks[order[1:]] = equal
    marks[order[:-1]] |= equal
    told = [np.packbits(part).tobytes() if part.any() else None for part in np.split(marks, np.cumsum(sizes)[:-1])]
    return rows.select(["part", "block", "range"]).append_column("marks", pa.array(told, pa.binary()))


def _stored_blocks(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Store the texts in blocks, bucketed by groups of blocks; returns them and the bytes they hold."""
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, written = TaskContext.get().partitionId(), 0, 0
        ids, texts = [], []

        def block() -> pa.RecordBatch:
            digests = [hashlib.blake2b(t, digest_size=16).digest() if len(t) >= length else None for t in texts]
            return pa.RecordBatch.from_pylist([{
                "part": (task << 24) + written // GROUP_BYTES, "block": number, "ids": ids, "sizes": [len(t) for t in texts], "digests": digests,
                "text": b"".join(texts)}], schema=pa.schema({
                    "part": pa.int64(), "block": pa.int32(), "ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
                    "digests": pa.list_(pa.binary()), "text": pa.binary()}))

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                value = text.as_py() or b""
                if texts and size + len(value) > BLOCK_BYTES:
                    yield block()
                    number, written, size = number + 1, written + size, 0
                    ids, texts = [], []
                ids.append(doc_id)
                texts.append(value)
                size += len(value)
        if texts:
            yield block()

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        pack, "part long, block int, ids array<long>, sizes array<long>, digests array<binary>, text binary")
    buckets = min(MAX_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions()))
    name = f"text_blocks_{uuid.uuid4().hex}"
    packed.write.bucketBy(buckets, "part").sortBy("part").option("path", new_run_dir(spark, "text-blocks")).option("compression", "zstd").saveAsTable(name)
    blocks = spark.table(name)
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry only: the files stay, and `blocks` reads them
    return blocks, total


def _copied_texts(blocks: DataFrame) -> DataFrame:
    """Per part, the texts that equal another one as a whole, and whether they are its later copies."""
    texts = blocks.select("part", "block", F.posexplode("digests").alias("place", "digest")).where("digest is not null")
    place = F.struct("part", "block", "place")
    groups = texts.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = texts.join(materialise(groups.drop("n"), "text-copies"), "digest")
    return materialise(
        copies.groupBy("part").agg(F.collect_list(F.struct("block", "place", (place != F.col("first")).alias("later"))).alias("copies")), "text-copies")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Find all bytes of `docs(doc_id, text)` that lie in a string of `length` bytes that occurs twice.

    Returns, per row, doc_id, n_bytes, spans (maximal runs of such bytes, as start and end in UTF-8
    bytes, end exclusive) and kept (the other bytes joined; a cut may fall within a character).
    Occurrences may overlap, and may lie in one text or in two, but never reach over the end of a
    text. All of them count, the first one included. Null texts count as empty. Repeated rows are
    texts of their own, so they are copies of each other. An empty table gives an empty result.
    Other columns are ignored. `length` is at least 3.
    """
    if length < 3:
        raise ValueError("length must be 3 or more")
    blocks, total = _stored_blocks(docs, length)
    copies = _copied_texts(blocks)
    ranges = total // RANGE_NAMES + 1
    columns = ["part", "block", "sizes", "text", "copies"]

    def own(name: str):
        return F.filter(name, lambda x: x.block == F.col("block")).alias(name)

    def read(batch: pa.RecordBatch, k: int) -> Block:
        return Block(batch.column("sizes")[k].as_py(), batch.column("text")[k].as_buffer(), batch.column("copies")[k].as_py(), length)

    def samples(block: Block) -> tuple[np.ndarray, Names]:
        places = block.sampled()
        return places, Names(triple_names(block.text, places, block.shared)[0], ranges)

    def rest(block: Block, marks: list | None) -> tuple[np.ndarray, Names]:
        places, names = samples(block)
        begins = block.merged(places[names.repeated(marks or [])])
        names, more = triple_names(block.text, begins, length)
        return begins, Names(names, ranges, more)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = read(batch, k)
                names = rest(block, batch.column("sampled")[k].as_py())[1] if "sampled" in batch.schema.names else samples(block)[1]
                parts = list(names.parts())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("part")[k].as_py()] * len(parts), pa.int64()), pa.array([batch.column("block")[k].as_py()] * len(parts), pa.int32()),
                     pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary()), pa.array([p[2] for p in parts], pa.binary())],
                    ["part", "block", "range", "names", "more"])

    def compared(rows: DataFrame, name: str) -> DataFrame:
        """Sort the names that `rows` deal out, and send the marks of repeated ones back to their part."""
        marks = rows.mapInArrow(deal, "part long, block int, range int, names binary, more binary").groupBy("range").applyInArrow(
            _compare_neighbours, "part long, block int, range int, marks binary").where("marks is not null")
        return materialise(marks.groupBy("part").agg(F.collect_list(F.struct("block", "range", "marks")).alias(name)), f"text-{name}")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = read(batch, k)
                begins, names = rest(block, batch.column("sampled")[k].as_py())
                spans = block.spans(begins[names.repeated(batch.column("merged")[k].as_py() or [])])
                raw, kept = batch.column("text")[k].as_buffer(), []
                for start, size, cuts in zip(block.starts.tolist(), block.sizes.tolist(), spans, strict=True):
                    edges = [0, *(edge for cut in cuts for edge in cut), size]
                    kept.append(b"".join(raw[start + a : start + b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[k].values, pa.array(block.sizes),
                     pa.array([[{"start": a, "end": b} for a, b in cuts] for cuts in spans], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    told = blocks.join(copies, "part", "left")
    sampled = compared(told.select(*columns[:-1], own("copies")), "sampled")
    told = told.join(sampled, "part", "left")
    merged = compared(told.select(*columns[:-1], own("copies"), own("sampled")), "merged")
    return told.join(merged, "part", "left").select("ids", *columns[:-1], own("copies"), own("sampled"), own("merged")).mapInArrow(
        finish, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
