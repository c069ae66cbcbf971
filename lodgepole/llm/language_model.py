"""Language-model scoring with a hidden Markov model trained on the corpus itself.

Word counts cover every training text. The frequent words are the symbols of a hidden Markov
model whose states Baum-Welch learns from expected counts summed over all partitions; all other
words share one rare symbol, within which a word has its smoothed share of the counts. The
forward recursion then gives the exact probability of each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise, text_slices, utf8_column

RARE, END = 65534, 65535  # symbols are stored in 16 bits
SYMBOLS = 65536
BLOCK = 4096
FLUSH_WORDS = 400_000
CELLS = 1 << 20  # tokens handled at a time by the recursions


@dataclass(frozen=True)
class HmmConfig:
    """Parameters of the model.

    known_words bounds the word table sent to every executor; rarer words are looked up by a
    join. symbols bounds the words with emissions of their own. Training cuts long texts into
    pieces of `piece` tokens and uses all of them.
    """

    states: int = 8
    symbols: int = 40_000
    known_words: int = 1 << 18
    iterations: int = 5
    piece: int = 512
    prior: float = 50.0


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of `texts(text)`: words as bytes, A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(seen.keys()), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for part in text_slices(batch):
                for text in utf8_column(part.column("text")):
                    seen.update(text.lower().split())
                if len(seen) > FLUSH_WORDS:
                    yield flush()
        if seen:
            yield flush()

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Word counts of the training texts: the frequent words here, all of them in `counts`."""

    counts: DataFrame
    words: list[bytes]
    numbers: np.ndarray
    texts: int
    tokens: int
    distinct: int

    @staticmethod
    def build(training: DataFrame, known_words: int) -> Vocabulary:
        counts = materialise(count_words(training), "lm-word-counts")
        texts = training.count()
        # The smallest count whose words still fit the table, from a histogram of fixed size.
        step = F.floor(F.log2("n") * 16)
        bins = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).collect()
        least, held = 1 << 62, 0
        for row in sorted(bins, key=lambda r: -r.step):
            held += row.words
            if held > known_words:
                break
            least = row.least
        known = sorted(((r.n, bytes(r.word)) for r in counts.where(F.col("n") >= least).toLocalIterator()), key=lambda x: (-x[0], x[1]))
        return Vocabulary(
            counts, [w for _, w in known], np.array([n for n, _ in known], np.int64), texts,
            sum(r.n for r in bins) + texts, sum(r.words for r in bins) + (texts > 0))


@dataclass
class Hmm:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row per symbol, one column per state


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of texts of similar length, each group padded to at most CELLS tokens (or one text)."""
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        take = max(1, CELLS // max(1, int(lengths[order[at]])))
        yield order[at : at + take]
        at += take


def _padded(codes: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols as a time-by-text matrix and the number of texts still running at each time."""
    lengths = np.array([len(codes[i]) for i in chosen])
    grid = np.zeros((lengths[0], len(chosen)), np.int64)
    for k, i in enumerate(chosen):
        grid[: lengths[k], k] = codes[i]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    return grid, running


def log_likelihoods(codes: list[np.ndarray], model: Hmm) -> np.ndarray:
    """log10 probability of each symbol sequence, by the scaled forward recursion."""
    out = np.zeros(len(codes))
    for chosen in _groups(np.array([len(c) for c in codes], np.int64)):
        grid, running = _padded(codes, chosen)
        logs = np.zeros(len(chosen))
        state = np.broadcast_to(model.start, (len(chosen), len(model.start)))
        for t, n in enumerate(running):
            state = (state[:n] @ model.move if t else state[:n]) * model.emit[grid[t, :n]]
            total = state.sum(axis=1)
            logs[:n] += np.log10(total)
            state = state / total[:, None]
        out[chosen] = logs
    return out


def expected_counts(codes: list[np.ndarray], model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences under the model (forward-backward)."""
    states = len(model.start)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((SYMBOLS, states))
    for chosen in _groups(np.array([len(c) for c in codes], np.int64)):
        grid, running = _padded(codes, chosen)
        forward = np.zeros((*grid.shape, states), np.float32)
        scale = np.ones(grid.shape, np.float32)
        for t, n in enumerate(running):
            state = (forward[t - 1, :n] @ model.move if t else model.start) * model.emit[grid[t, :n]]
            scale[t, :n] = state.sum(axis=1)
            forward[t, :n] = state / scale[t, :n, None]
        later = np.ones((len(chosen), states), np.float32)
        for t in range(len(running) - 1, 0, -1):
            n = running[t]
            ahead = model.emit[grid[t, :n]] * later[:n] / scale[t, :n, None]
            moves += forward[t - 1, :n].T @ ahead
            forward[t, :n] *= later[:n]
            later[:n] = ahead @ model.move.T
        forward[0] *= later
        starts += forward[0].sum(axis=0)
        flat = grid.ravel()
        for s in range(states):
            emits[:, s] += np.bincount(flat, weights=forward[:, :, s].ravel(), minlength=SYMBOLS)
    return starts, moves * model.move, emits


def train(encoded: DataFrame, shares: np.ndarray, config: HmmConfig) -> Hmm:
    """Baum-Welch over all rows of `encoded(codes)`; shares holds each symbol's share of all tokens.

    Every iteration sums the expected counts of all partitions in two levels of fixed fan-in, so
    that neither a task nor the driver receives more than a bounded number of count blocks.
    """
    spark, states = encoded.sparkSession, config.states
    draw = np.random.default_rng(7)
    emit = shares[:, None] * draw.exponential(size=(SYMBOLS, states)) ** 2
    move = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * (0.95 - 0.05 / max(1, states - 1))
    model = Hmm(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    schema = "part int, block int, counts binary"

    def add(key, table):
        total = sum(np.frombuffer(raw, np.float64) for raw in table.column("counts").to_pylist())
        block, part = (k.as_py() for k in key)
        return pa.table({"part": pa.array([part // 256], pa.int32()), "block": pa.array([block], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    for _ in range(config.iterations):
        current = spark.sparkContext.broadcast(tuple(x.astype(np.float32) for x in (model.start, model.move, model.emit)))

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            totals, pieces, size = None, [], 0

            def take() -> None:
                nonlocal totals, pieces, size
                found = expected_counts(pieces, Hmm(*current.value))
                totals = found if totals is None else tuple(a + b for a, b in zip(totals, found, strict=True))
                pieces, size = [], 0

            for batch in batches:
                for raw in batch.column("codes").to_pylist():
                    codes = np.frombuffer(raw, np.uint16)
                    pieces += [codes[i : i + config.piece] for i in range(0, len(codes), config.piece)]
                    size += len(codes)
                    if size > 4 * CELLS:
                        take()
            if pieces:
                take()
            if totals is None:
                return
            starts, moves, emits = totals
            blocks = [(-1, np.concatenate([starts, moves.ravel()]))]
            blocks += [(b, emits[b * BLOCK : (b + 1) * BLOCK].ravel()) for b in range(SYMBOLS // BLOCK)]
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part // 256] * len(blocks), pa.int32()), pa.array([b for b, _ in blocks], pa.int32()),
                 pa.array([c.tobytes() for _, c in blocks], pa.binary())], ["part", "block", "counts"])

        rows = encoded.select("codes").mapInArrow(collect, schema)
        for _ in range(2):
            rows = rows.groupBy("block", "part").applyInArrow(add, schema)
        sums: dict[int, np.ndarray] = {}
        for row in rows.collect():  # (SYMBOLS + states + 1) x states numbers, in blocks
            sums[row.block] = sums.get(row.block, 0) + np.frombuffer(row.counts, np.float64)
        if not sums:
            return model
        heads = sums.pop(-1)
        starts, moves = heads[:states], heads[states:].reshape(states, states)
        emits = np.concatenate([sums[b].reshape(BLOCK, states) for b in range(SYMBOLS // BLOCK)])
        emits = emits + config.prior * shares[:, None]
        model = Hmm((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
        current.unpersist()
    return model


def _encode(docs: DataFrame, vocabulary: Vocabulary, symbols: int) -> DataFrame:
    """Symbols of every text, sums over its known words, and the words that need a lookup."""
    table = docs.sparkSession.sparkContext.broadcast((vocabulary.words, np.log10(np.append(vocabulary.numbers, 0) + 1.0)))
    tail = pa.struct([("word", pa.binary()), ("times", pa.int64())])
    ranks: dict[bytes, int] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = table.value
        ranks.update(zip(words, range(len(words)), strict=True))
        missing = len(words)
        for batch in batches:
            for part in text_slices(batch):
                codes, tokens, known, total, rare_logs, rare, offsets, lookup = [], [], [], [], [], [], [0], Counter()
                names, times = [], []
                for text in utf8_column(part.column("text")):
                    split = text.lower().split()
                    rank = np.fromiter((ranks.get(w, missing) for w in split), np.int64, len(split))
                    far = np.flatnonzero(rank == missing)
                    lookup = Counter(split[i] for i in far)
                    names += lookup.keys()
                    times += lookup.values()
                    offsets.append(len(names))
                    scores = logs[rank]
                    outside = rank >= symbols
                    codes.append(np.append(np.where(outside, RARE, rank), END).astype(np.uint16).tobytes())
                    tokens.append(len(split) + 1)
                    known.append(len(split) - len(far))
                    total.append(scores.sum())
                    rare_logs.append(scores[outside].sum())
                    rare.append(int(outside.sum()))
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()),
                    pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(times, pa.int64())], fields=list(tail)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("training"), pa.array(codes, pa.binary()),
                     pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(total, pa.float64()),
                     pa.array(rare_logs, pa.float64()), pa.array(rare, pa.int64()), lists],
                    ["row", "doc_id", "training", "codes", "tokens", "known", "logs", "rare_logs", "rare", "lookup"])

    return docs.mapInArrow(
        run, "row long, doc_id long, training boolean, codes binary, tokens long, known long, logs double, "
        "rare_logs double, rare long, lookup array<struct<word:binary,times:long>>")


def score_texts(docs: DataFrame, training: Column, config: HmmConfig = HmmConfig()) -> DataFrame:
    """Score every row of `docs(doc_id, text)` with a model learnt from the rows where `training` holds.

    Tokens are the words of a text (A-Z lower-cased, split at white space) and one end. Returns
    per row: doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (under the model).

    Null texts count as empty: one end token. Repeated rows each count and each give a row.
    Without training rows every word is unseen. An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    vocabulary = Vocabulary.build(rows.where("training"), config.known_words)
    symbols = min(config.symbols, len(vocabulary.words), RARE)
    encoded = materialise(_encode(rows, vocabulary, symbols), "lm-encoded")

    all_tokens = vocabulary.tokens + vocabulary.distinct + 1
    shares = np.zeros(SYMBOLS)
    shares[:symbols] = vocabulary.numbers[:symbols] + 1
    shares[END] = vocabulary.texts + 1
    rare_total = all_tokens - shares.sum() + 1  # counts of all rarer words, each plus one, and one unseen word
    shares[RARE] = rare_total
    trained = train(encoded.where("training"), shares / shares.sum(), config)
    model = spark.sparkContext.broadcast((trained.start, trained.move, trained.emit))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c, np.uint16) for c in batch.column("codes").to_pylist()]
            scores = log_likelihoods(codes, Hmm(*model.value))
            names = [n for n in batch.schema.names if n != "codes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)], [*names, "sequence"])

    scored = encoded.select("row", "doc_id", "training", "codes", "tokens", "known", "logs", "rare_logs", "rare").mapInArrow(
        forward, "row long, doc_id long, training boolean, tokens long, known long, logs double, rare_logs double, rare long, sequence double")
    looked_up = (
        encoded.select("row", F.explode("lookup").alias("l")).select("row", "l.word", "l.times")
        .join(vocabulary.counts, "word")
        .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    more_logs, end_known = F.coalesce("more_logs", F.lit(0.0)), int(vocabulary.texts > 0)
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "training", F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs + float(np.log10(vocabulary.texts + 1)) - F.col("tokens") * float(np.log10(all_tokens))).alias("base_score"),
        (F.col("sequence") + F.col("rare_logs") + more_logs - F.col("rare") * float(np.log10(rare_total))).alias("score"),
    )
