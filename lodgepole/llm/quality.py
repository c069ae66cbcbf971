"""Text quality classifier: logistic regression over hashed word n-grams.

Training is follow-the-regularised-leader (FTRL-proximal) on a bounded sample of labelled texts,
spread over a fixed number of shards whose models are averaged. Scoring is a sparse dot product
per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise, text_slices, utf8_column

# A token is a run of word bytes (letters and digits of any language) or a run of one other byte.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|([!-/:-@\[-^`{-~])\1*")
SAME = 0x9E3779B1  # stands for a word that repeats one of the two before it
NORM = 8.0  # length of every feature vector: long enough for confident scores


@dataclass(frozen=True)
class QualityConfig:
    """Parameters of the classifier.

    max_labelled bounds the expected number of training texts; all other parameters are those of
    the hashed features and of the FTRL updates.
    """

    feature_bits: int = 18
    max_labelled: int = 24_000
    shards: int = 6
    epochs: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 1.0


def features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of a text: distinct indexes and their weights (L2 norm NORM).

    A word equal to the one or two before it is hashed as a repetition, so that looping texts
    look alike whatever words they loop over. Index 0 is the bias.
    """
    words = [m.group() for m in TOKEN.finditer(text)]
    n = len(words)
    if not n:
        return np.zeros(1, np.int64), np.ones(1)
    hashed = np.fromiter(map(crc32, words), np.uint64, n)
    shown = hashed.copy()
    for gap in (1, 2):
        shown[gap:][hashed[gap:] == hashed[:-gap]] = SAME + gap
    upper = np.fromiter((w.isupper() for w in words), bool, n)
    pairs = (shown[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (shown[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    shapes = np.where(upper, np.uint64(0x51ED270B), np.uint64(0))
    shapes = shapes[shapes > 0]
    grams = np.concatenate([shown * np.uint64(0xD6E8FEB86659FD93), pairs, shapes * np.uint64(0xA0761D6478BD642F)])
    index = (grams >> np.uint64(64 - bits)).astype(np.int64)
    index, counts = np.unique(index, return_counts=True)
    weights = np.sqrt(counts)
    weights *= NORM / np.sqrt((weights**2).sum())
    return np.concatenate([[0], index]), np.concatenate([[1.0], weights])


def _ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], config: QualityConfig) -> np.ndarray:
    """FTRL-proximal over the examples of one shard, in the order given."""
    size = 1 << config.feature_bits
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        step = (config.beta + np.sqrt(n[i])) / config.alpha + config.l2 / max(1, len(examples))
        return np.where(np.abs(zi) <= config.l1, 0.0, -(zi - np.sign(zi) * config.l1) / step)

    for _ in range(config.epochs):
        for index, value, label in examples:
            w = weights(index)
            chance = 1 / (1 + np.exp(-np.clip((w * value).sum(), -30, 30)))
            gradient = (chance - label) * value
            grown = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / config.alpha * w
            n[index] = grown
    return weights(np.arange(size)).astype(np.float32)


def train(labelled: DataFrame, config: QualityConfig = QualityConfig()) -> np.ndarray:
    """Learn feature weights from `labelled(text, label)`; rows without a label are ignored.

    At most about `max_labelled` rows are used, chosen by a hash of the text. No labels at all
    give weights of zero (every score 0.5).
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("label").cast("int")).where("label is not null")
    total = rows.count()
    if not total:
        return np.zeros(1 << config.feature_bits, np.float32)
    order = F.xxhash64(F.coalesce("text", F.lit("")))
    share = min(1.0, config.max_labelled / total)
    sample = rows.where(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [features(t, config.feature_bits) for t in utf8_column(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0].astype(np.int32).tobytes() for f in found], pa.binary()),
                     pa.array([f[1].astype(np.float32).tobytes() for f in found], pa.binary()),
                     part.column("label"), part.column("shard"), part.column("place")],
                    ["index", "value", "label", "shard", "place"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, list] = {}
        for batch in batches:
            for index, value, label, shard in zip(*(batch.column(c).to_pylist() for c in ("index", "value", "label", "shard")), strict=True):
                shards.setdefault(shard, []).append(
                    (np.frombuffer(index, np.int32), np.frombuffer(value, np.float32), label))
        for examples in shards.values():
            learned = _ftrl(examples, config)
            yield pa.RecordBatch.from_arrays(
                [pa.array([learned.tobytes()], pa.binary()), pa.array([len(examples)], pa.int64())], ["weights", "rows"])

    dealt = sample.select("text", "label", F.pmod(F.shiftright(order, 31), F.lit(config.shards)).cast("int").alias("shard"),
                          order.alias("place")).mapInArrow(
        hashed, "index binary, value binary, label int, shard int, place long")
    models = (
        dealt.repartition(config.shards, "shard").sortWithinPartitions("shard", "place", "label")
        .mapInArrow(fit, "weights binary, rows long")
    ).collect()  # one row of fixed size per shard
    if not models:
        return np.zeros(1 << config.feature_bits, np.float32)
    shares = np.array([m.rows for m in models], float)
    return np.average([np.frombuffer(m.weights, np.float32) for m in models], axis=0, weights=shares).astype(np.float32)


def _chance(text: bytes, weights: np.ndarray, bits: int) -> float:
    index, value = features(text, bits)
    return float(1 / (1 + np.exp(-np.clip((weights[index] * value).sum(), -30, 30))))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of `docs(doc_id, text)`: the chance that the label is 1.

    Null and empty texts are scored from the bias alone. Repeated rows each give a row.
    """
    bits = int(len(weights)).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2^feature_bits numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for part in text_slices(batch):
                scores = [_chance(text, w, bits) for text in utf8_column(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows of `docs`, with all columns, whose text scores at least `least`."""
    bits = int(len(weights)).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = (_chance(t, shared.value, bits) for t in utf8_column(part.column("text")))
                yield part.filter(pa.array([s >= least for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def train_on_labels(docs: DataFrame, labels: DataFrame, train_rows: Column | None = None,
                    config: QualityConfig = QualityConfig()) -> np.ndarray:
    """Learn from `docs(doc_id, text)` joined with `labels(doc_id, label)`.

    train_rows, a condition on doc_id, limits which labels may be used.
    """
    usable = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    if train_rows is not None:
        usable = usable.where(train_rows)
    total = max(1, usable.count())
    # The bound is applied to the labels first, so that only sampled texts are read and moved.
    share = min(1.0, 1.2 * config.max_labelled / total)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return train(materialise(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"), "quality-sample"), config)
