"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch of texts are joined into one string and indexed by a suffix array.
A binary search finds the range of suffixes that begin with each piece of the vocabulary, so all
occurrences of all pieces are known at once. Sorted by position they form a lattice, which is
relaxed from left to right. A byte-pair vocabulary has exactly one valid piece ending at each
position: the one whose boundary to the piece before it no merge would have crossed. The result
equals that of applying the merges in order of their scores.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import text_slices

SPACE = "▁"
# No piece spans a line end or continues over a space, so these parts are encoded one by one.
PART = re.compile(r"\n| *[^ \n]+| +")
BLOCK_CHARS = 1 << 18
SLICE_BYTES = 4 << 20
KEPT_PARTS = 1 << 19  # encoded words that are kept for the texts that follow
MEMO = 1 << 21
NONE, UNKNOWN = -1, 0


@dataclass
class Pieces:
    """The tables of a vocabulary, all indexed by piece id.

    made is the time at which merging forms a piece (0 for single characters) from its left and
    right half; joins maps two adjacent pieces to the one they merge into.
    """

    texts: list[str]
    usable: np.ndarray
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    join_keys: np.ndarray
    join_made: np.ndarray
    byte_ids: np.ndarray

    def parts(self) -> tuple:
        return tuple(getattr(self, name) for name in self.__dataclass_fields__)


def load_pieces(model_file: str) -> Pieces:
    """Read a byte-pair SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(size)])
    ids = {texts[i]: i for i in np.flatnonzero(plain)}
    made = np.array([0.0 if len(t) == 1 else -model.get_score(i) + 1 for i, t in enumerate(texts)])
    joins = {}
    for text, piece in ids.items():
        for cut in range(1, len(text)):
            a, b = ids.get(text[:cut]), ids.get(text[cut:])
            if a is not None and b is not None:
                joins[a, b] = piece
    left, right, usable = np.zeros(size, np.int64), np.zeros(size, np.int64), plain.copy()
    for text, piece in ids.items():
        symbols = [ids.get(c, NONE) for c in text]
        while len(symbols) > 1:  # merge as the encoder would, best score first, then leftmost
            times = [made[joins[pair]] if pair in joins else np.inf for pair in zip(symbols, symbols[1:], strict=False)]
            at = int(np.argmin(times)) if len(times) > 1 else 0
            if times[at] == np.inf:
                break
            halves = symbols[at], symbols[at + 1]
            symbols[at : at + 2] = [joins[halves]]
            if len(symbols) == 1:
                left[piece], right[piece] = halves
        usable[piece] = len(symbols) == 1 and symbols[0] == piece
    keys = np.array([a * size + b for a, b in joins], np.int64)
    order = np.argsort(keys)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    return Pieces(texts, usable, made, left, right, keys[order], made[np.array(list(joins.values()))][order], byte_ids)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first `depth` symbols, by prefix doubling."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[: len(rank) - width] = rank[width:]
        key = rank * (len(rank) + 2) + ahead
        order = np.argsort(key)
        if 2 * width >= depth:
            return order
        placed = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[1], placed[1:] != placed[:-1]]))
        width *= 2


def find_pieces(codes: np.ndarray, order: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of suffixes that begin with each row of `wanted`, narrowed symbol by symbol."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(codes), np.int64)
    padded = np.concatenate([codes, np.zeros(wanted.shape[1], codes.dtype)])
    for place in range(wanted.shape[1]):
        live = np.flatnonzero((lengths > place) & (low < high))
        if not len(live):
            break
        symbol = wanted[live, place]
        ends = []
        for above in (False, True):
            a, b = low[live].copy(), high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) >> 1
                found = padded[order[np.minimum(middle, len(order) - 1)] + place]
                before = found <= symbol if above else found < symbol
                a, b = np.where(open_ & before, middle + 1, a), np.where(open_ & ~before, middle, b)
            ends.append(a)
        low[live], high[live] = ends
    return low, high


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes and decodes with one vocabulary; reusable across batches."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.size = pieces, len(pieces.texts)
        chosen = np.flatnonzero(pieces.usable)
        self.chosen = chosen
        self.lengths = np.array([len(pieces.texts[i]) for i in chosen])
        self.wanted = np.zeros((len(chosen), self.lengths.max(initial=1)), np.uint32)
        for row, i in enumerate(chosen):
            self.wanted[row, : self.lengths[row]] = np.frombuffer(pieces.texts[i].encode("utf-32-le"), np.uint32)
        self.length_of = np.ones(self.size, np.int64)
        self.length_of[chosen] = self.lengths
        self.memo_keys, self.memo_values = np.full(MEMO, -1, np.int64), np.zeros(MEMO, bool)
        self.bytes_of = [t.replace(SPACE, " ").encode() for t in pieces.texts]
        for value, i in enumerate(pieces.byte_ids):
            self.bytes_of[i] = bytes([value])
        self._forget()

    def _forget(self) -> None:
        self.seen, self.kept_ids, self.kept_counts = Numbered(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When two adjacent pieces would merge; infinity if never."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pieces.join_keys, key), len(self.pieces.join_keys) - 1)
        return np.where(self.pieces.join_keys[at] == key, self.pieces.join_made[at], np.inf)

    def _stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging never crosses the boundary between adjacent pieces.

        The merges of both sides are undone from the last to the first. Between two of them, the
        symbols at the boundary would merge if their own time is earlier than the later one; of
        equal times the leftmost merge comes first.
        """
        apart = np.ones(len(a), bool)
        live, until, tie = np.arange(len(a)), np.full(len(a), np.inf), np.zeros(len(a), bool)
        x, y = a.copy(), b.copy()
        while len(live):
            cross = self._joined(x, y)
            crossed = (cross < until) | (tie & (cross == until) & (cross < np.inf))
            apart[live[crossed]] = False
            made_x, made_y = self.pieces.made[x], self.pieces.made[y]
            on = ~crossed & ((made_x > 0) | (made_y > 0))
            live, x, y, made_x, made_y = live[on], x[on], y[on], made_x[on], made_y[on]
            undo_x = made_x > made_y
            until, tie = np.where(undo_x, made_x, made_y), ~undo_x
            x, y = np.where(undo_x, self.pieces.right[x], x), np.where(undo_x, y, self.pieces.left[y])
        return apart

    def _valid(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As _stays_apart, remembering earlier answers."""
        key = a * self.size + b
        slot = (key * 0x9E3779B1 >> 7) & (MEMO - 1)
        answer = self.memo_values[slot]
        missing = np.flatnonzero(self.memo_keys[slot] != key)
        if len(missing):
            answer[missing] = self._stays_apart(a[missing], b[missing])
            self.memo_keys[slot[missing]], self.memo_values[slot[missing]] = key[missing], answer[missing]
            # Two new pairs may share a slot; then only the last one written may keep it.
            lost = missing[self.memo_keys[slot[missing]] != key[missing]]
            self.memo_keys[slot[lost]] = -1
        return answer

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts one after another, and the number of ids of each part."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        codes = np.frombuffer("\0".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        order = suffix_array(codes, self.wanted.shape[1])
        low, high = find_pieces(codes, order, self.wanted, self.lengths)
        counts = high - low
        spans = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        begins, ids = order[spans], np.repeat(self.chosen, counts)
        single = np.zeros(len(codes) + 1, bool)
        single[begins[self.length_of[ids] == 1]] = True
        strange = np.flatnonzero(~single[:-1] & (codes != 0))  # characters that no piece covers alone
        begins, ids = np.concatenate([begins, strange]), np.concatenate([ids, np.full(len(strange), UNKNOWN)])

        offset = np.arange(len(codes)) - np.repeat(starts, sizes + 1)[: len(codes)]
        ends = begins + self.length_of[ids]
        reach = offset[begins] + self.length_of[ids]
        by_reach = np.argsort(reach, kind="stable")
        begins, ends, ids, reach = begins[by_reach], ends[by_reach], ids[by_reach], reach[by_reach]
        last = np.full(len(codes) + 1, NONE, np.int64)
        bounds = np.searchsorted(reach, np.arange(1, int(sizes.max(initial=0)) + 2))
        for a, b in zip(bounds, bounds[1:], strict=False):
            start, piece = begins[a:b], ids[a:b]
            before, first = last[start], offset[start] == 0
            good = first | (before == UNKNOWN) | ((piece == UNKNOWN) & (before != NONE))
            ask = np.flatnonzero(~good & (before != NONE))
            good[ask] = self._valid(before[ask], piece[ask])
            last[ends[a:b][good]] = piece[good]

        # Walk back from the end of every part.
        at, rows, chain_rows, chain_ids, chain_ends = starts + sizes, np.arange(len(parts)), [], [], []
        while True:
            on = at > starts[rows]
            at, rows = at[on], rows[on]
            if not len(rows):
                break
            piece = last[at]
            chain_rows.append(rows)
            chain_ids.append(piece)
            chain_ends.append(at)
            at = at - self.length_of[piece]
        if not chain_rows:
            return np.zeros(0, np.int64), np.zeros(len(parts), np.int64)
        places = np.concatenate(chain_ends)
        by_place = np.argsort(places)
        rows, ids, places = np.concatenate(chain_rows)[by_place], np.concatenate(chain_ids)[by_place], places[by_place]
        if (ids == UNKNOWN).any():  # spelt out in bytes
            spelt = [list(chr(c).encode("utf-8", "replace")) for c in codes[places[ids == UNKNOWN] - 1]]
            repeats = np.ones(len(ids), np.int64)
            repeats[ids == UNKNOWN] = [len(s) for s in spelt]
            unknown = np.repeat(ids == UNKNOWN, repeats)
            rows, ids = np.repeat(rows, repeats), np.repeat(ids, repeats)
            ids[unknown] = self.pieces.byte_ids[[b for s in spelt for b in s]]
        return ids, np.bincount(rows, minlength=len(parts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and the number of ids of each text.

        Words are encoded when they first appear and kept for later calls, up to a bounded number.
        """
        if len(self.seen) > KEPT_PARTS:
            self._forget()
        known, used = len(self.seen), []
        for text in texts:
            parts = PART.findall(" " + text) if text else []
            used.append(np.fromiter(map(self.seen.__getitem__, parts), np.int32, len(parts)))
        all_ids, all_counts, held, size = [self.kept_ids], [self.kept_counts], [], 0

        def finish() -> None:
            ids, found = self.encode_parts(held)
            all_ids.append(ids.astype(np.int32))
            all_counts.append(found)

        for part in islice(self.seen, known, None):
            held.append(part.replace(" ", SPACE).replace("\0", "�"))
            size += len(part) + 1
            if size > BLOCK_CHARS:
                finish()
                held, size = [], 0
        if held:
            finish()
        self.kept_ids, self.kept_counts = ids, found = np.concatenate(all_ids), np.concatenate(all_counts)
        firsts, counts = np.cumsum(found) - found, np.zeros(len(texts), np.int64)
        out = [np.zeros(0, np.int32)]
        for k, parts in enumerate(used):
            n = found[parts]
            counts[k] = n.sum()
            out.append(ids[np.repeat(firsts[parts] - (np.cumsum(n) - n), n) + np.arange(counts[k])])
        return np.concatenate(out), counts

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def tokenise(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every row of `docs(doc_id, text)` and decode it again.

    model_file defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names; only the
    driver reads it. Returns doc_id, n_tokens, tokens and restored (whether decoding gives the
    text back). Null texts count as empty and have no tokens. Repeated rows each give a row. An
    empty table gives an empty result. Other columns are ignored.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(pieces.parts())  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Pieces(*shared.value))
        for batch in batches:
            for piece in text_slices(batch, size=SLICE_BYTES):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                restored = [encoder.decode(ids[end - n : end]) == text for text, end, n in zip(texts, ends, counts, strict=True)]
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(restored, pa.bool_())],
                    ["doc_id", "n_tokens", "tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, tokens array<int>, restored boolean")
