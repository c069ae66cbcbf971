"""Near-duplicate documents by SimHash, found with ball hashing that meets in the middle.

Two fingerprints that differ in at most `max_bits` bits share a point within half that distance
of both. So every distinct fingerprint emits all points within half the distance, and the
fingerprints that meet at a point are near copies of each other. At most 65 distinct fingerprints
can meet at a point of radius one, however many documents carry them, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise, text_slices, utf8_column
from lodgepole.operators.components import connected_components

HASH_SEED = 42
BITS = 64
COUNT_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    Words are runs of non-space bytes after lower-casing A-Z. Each shingle of `shingle_words`
    words (the whole text if it has fewer) is hashed with XXH64; a bit is set if more than half
    of the hashes have it. A text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNT_BLOCK):
        part = hashes[start : start + COUNT_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `ids` and simhash for every row of `docs`; simhash holds the text's bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values = [fingerprint(t, shingle_words) for t in utf8_column(part.column("text"))]
                signed = np.array(values, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in ids), pa.array(signed)], [*ids, "simhash"])

    return docs.select(*(F.col(i).cast("long") for i in ids), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{i} long" for i in (*ids, "simhash")))


def _ball(value: Column, radius: int) -> Column:
    """Every number within `radius` bits of `value`, as an array."""
    masks = [0] + [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(BITS), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.lit(signed).cast("array<bigint>"), lambda mask: value.bitwiseXOR(mask))


def near_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within `max_bits` bits of each other.

    Every fingerprint at a meeting point is linked to the smallest one there: enough to connect
    them all without listing all pairs. The bit distance of each link is checked.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: the ball of each fingerprint spans half of it")
    points = distinct.select("simhash", F.explode(_ball(F.col("simhash"), max_bits // 2)).alias("point"))
    met = points.withColumn("least", F.min("simhash").over(Window.partitionBy("point")))
    return (
        met.where(F.col("simhash") != F.col("least"))
        .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("least"))) <= max_bits)
        .select(F.col("least").alias("a"), F.col("simhash").alias("b"))
        .distinct()
    )


def _with_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """`distinct` with root, a fingerprint that stands for all those linked to each other."""
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "simhash")
    return distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Give every document the group of near copies it belongs to.

    Returns one row per input row: doc_id, simhash (the fingerprint's bits as a long) and
    component_id, the smallest doc_id reachable over links of at most `max_bits` bits.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows each give a
    row. A null doc_id gets the group of its text; a group of null ids alone has a null
    component_id. An empty table gives an empty result. Other columns are ignored.
    """
    prints = materialise(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = materialise(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    rooted = _with_roots(distinct, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    # Written so that the last join meets a plain table: a fingerprint shared by very many
    # documents can then be split over tasks.
    groups = materialise(rooted.join(smallest, "root").select("simhash", "component_id"), "simhash-groups")
    return prints.join(groups, "simhash", "left").select("doc_id", "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of `docs` without near copies: of each group, one row with the smallest doc_id stays.

    Rows count by their texts alone: different texts stay even if they share a doc_id or have none.
    A row without doc_id stands for its group only if no other row has one.
    """
    # Written with a key for each row, as ids may be missing or repeated.
    keyed = materialise(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "simhash-rows")
    prints = fingerprints(keyed.select("key", "row.doc_id", "row.text"), shingle_words, ("key", "doc_id"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key"))
    distinct = materialise(prints.groupBy("simhash").agg(first.alias("first")), "simhash-distinct")
    kept = _with_roots(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")
