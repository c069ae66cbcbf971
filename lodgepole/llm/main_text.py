"""Main-text extraction from HTML with a recurrent block labeller.

A page is read as a sequence of text blocks. Each block is described by its tag path and its
words, both hashed into short vectors, and a bidirectional LSTM written in numpy labels every
block as main text or not, using the whole page as context. Training needs no hand-made labels:
pages that mark up their article teach the model, and part of that markup is hidden from it so
that it learns to do without.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import text_slices, utf8_column

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAME = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")
# Elements whose content is not text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "select"}
# Elements within a line of text; all others begin a new block. These have no end tag.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Names that mark the article, and names that mark what surrounds it.
MAIN = set("article main content post entry story body text".split())
AROUND = set("nav menu header footer aside sidebar ad ads advert advertisement banner cookie notice consent form newsletter subscribe "
             "comment comments reply related share social promo sponsored breadcrumb pagination widget login search popup modal".split())

WIDTH = 48
PATH_WIDTH = 32
HIDDEN = 12


@dataclass
class Block:
    """A run of text between block boundaries, with the tags and names around it."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def read_blocks(html: str) -> list[Block]:
    """Cut a page into blocks in page order, with references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    words: list[str] = []
    linked, at, links = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append(Block(tuple(name for _, names in stack for name in names), text, linked))
        words.clear()
        linked = 0

    position, size = 0, len(html)
    while position < size:
        match = TAG.search(html, position)
        words.append(html[position : match.start() if match else size])
        linked += len(words[-1]) * (links > 0)
        if not match:
            break
        position = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3)
        if not tag:
            continue
        if tag in UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, position)
                position = end.end() if end else size
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                words.append("\n")
            continue
        flush()
        if closing:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    del stack[at:]
                    break
        elif tag not in EMPTY:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                stack.pop()
            stack.append((tag, (tag, *_names(attributes))))
    flush()
    return blocks


def _names(attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return ()
    found = (next(g for g in groups if g) if any(groups) else "" for groups in NAME.findall(attributes))
    return tuple(word for value in found for word in WORD.findall(value.lower()))


def _hashed(words: list[bytes], width: int) -> np.ndarray:
    """Signed counts of words by a fixed hashed place."""
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    return np.bincount(codes % width, weights=np.where(codes >> 31, 1.0, -1.0), minlength=width)


def describe(block: Block) -> np.ndarray:
    """The vector of a block: hashed tag path, hashed words, and its length and share of links."""
    out = np.zeros(WIDTH, np.float32)
    out[:PATH_WIDTH] = _hashed([name.encode() for name in set(block.path)], PATH_WIDTH)
    words = block.text.lower().encode().split()
    out[PATH_WIDTH:-4] = _hashed(words, WIDTH - PATH_WIDTH - 4) / (1 + len(words)) ** 0.5
    around, main = bool(AROUND.intersection(block.path)), bool(MAIN.intersection(block.path))
    out[-4:] = np.log1p(len(words)) / 4, min(1.0, block.linked / len(block.text)), 2 * around, main
    return out


def taught_label(path: tuple[str, ...]) -> int | None:
    """1 in a marked article, 0 in marked surroundings, None where the markup doesn't say."""
    if AROUND.intersection(path):
        return 0
    return 1 if {"article", "main"}.intersection(path) else None


class Labeller:
    """A bidirectional LSTM with a logistic output per block; `parts` are its arrays."""

    def __init__(self, parts: list[np.ndarray] | None = None):
        if parts is None:
            draw = np.random.default_rng(3)
            parts = []
            for _ in range(2):
                parts += [draw.normal(0, 0.2, (WIDTH + HIDDEN, 4 * HIDDEN)), np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)]
            parts += [draw.normal(0, 0.2, 2 * HIDDEN + WIDTH), np.zeros(1)]
        self.parts = parts

    @staticmethod
    def _run(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over (time, page, feature); masked steps keep the state."""
        pages = x.shape[1]
        h, c = np.zeros((pages, HIDDEN), x.dtype), np.zeros((pages, HIDDEN), x.dtype)
        inputs = x @ weights[:WIDTH] + bias
        out, trace = np.zeros((*x.shape[:2], HIDDEN), x.dtype), []
        for t in range(len(x)):
            gates = inputs[t] + h @ weights[WIDTH:]
            sig = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            i, f, o = sig[:, :HIDDEN], sig[:, HIDDEN : 2 * HIDDEN], sig[:, 2 * HIDDEN :]
            g = np.tanh(gates[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            trace.append((h, c, i, f, o, g, squashed, m))
            c = np.where(m, new, c)
            h = np.where(m, o * squashed, h)
            out[t] = h
        return out, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The chance of main text per (time, page)."""
        w1, b1, w2, b2, top, base = self.parts
        ahead, trace1 = self._run(x, mask, w1, b1)
        back, trace2 = self._run(x[::-1], mask[::-1], w2, b2)
        seen = np.concatenate([ahead, back[::-1], x], axis=2)
        return 1 / (1 + np.exp(-(seen @ top + base[0]))), (seen, trace1, trace2)

    @staticmethod
    def _back(x: np.ndarray, weights: np.ndarray, trace: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dw, db = np.zeros_like(weights), np.zeros(4 * HIDDEN)
        dh, dc = np.zeros_like(dout[0]), np.zeros_like(dout[0])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, m = trace[t]
            dh = dh + dout[t]
            kept_h, kept_c = np.where(m, 0, dh), np.where(m, 0, dc)
            dh, dc = np.where(m, dh, 0), np.where(m, dc, 0)
            dcell = dc + dh * o * (1 - squashed**2)
            dgates = np.concatenate([dcell * g * i * (1 - i), dcell * c * f * (1 - f), dh * squashed * o * (1 - o), dcell * i * (1 - g**2)], axis=1)
            dw[:WIDTH] += x[t].T @ dgates
            dw[WIDTH:] += h.T @ dgates
            db += dgates.sum(axis=0)
            dh, dc = dgates @ weights[WIDTH:].T + kept_h, dcell * f + kept_c
        return dw, db

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, known: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the known labels and its gradient for every part."""
        chance, (seen, trace1, trace2) = self.scores(x, mask)
        total = max(1, known.sum())
        loss = -(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-9) * known).sum() / total
        dz = (chance - labels) * known / total
        dseen = dz[:, :, None] * self.parts[4]
        dw1, db1 = self._back(x, self.parts[0], trace1, dseen[:, :, :HIDDEN])
        dw2, db2 = self._back(x[::-1], self.parts[2], trace2, dseen[::-1, :, HIDDEN : 2 * HIDDEN])
        return float(loss), [dw1, db1, dw2, db2, np.einsum("tp,tpf->f", dz, seen), np.array([dz.sum()])]


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH)), np.zeros((longest, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def fit(pages: list[str], rounds: int = 200, batch: int = 24, seed: int = 5) -> Labeller:
    """Train on pages whose markup names their article; others are left out.

    In every batch some blocks lose the names in their path, and some blocks around the article
    are given another such name, so that rare kinds of surroundings are learnt too.
    """
    taught = [b for b in map(read_blocks, pages) if any(taught_label(x.path) is not None for x in b)]
    model, draw = Labeller(), np.random.default_rng(seed)
    if not taught:
        return model
    names, telling = sorted(AROUND), AROUND | MAIN
    first, second = [np.zeros_like(p) for p in model.parts], [np.zeros_like(p) for p in model.parts]
    for step in range(1, rounds + 1):
        chosen = []
        for at in draw.integers(len(taught), size=batch):
            # A window of a long page is enough for one step; windows differ from step to step.
            start = int(draw.integers(max(1, len(taught[at]) - 60)))
            rows = []
            hide = draw.random() < 0.3
            for block in taught[at][start : start + 80]:
                label, path = taught_label(block.path), block.path
                if label == 0 and draw.random() < 0.5:
                    path = tuple(p for p in path if p not in telling) + (names[draw.integers(len(names))],)
                elif hide and label == 1:
                    path = tuple(p for p in path if p not in telling)
                rows.append((describe(Block(path, block.text, block.linked)), label))
                if label == 1 and draw.random() < 0.05:  # a notice or advert inside the article
                    inner = (*path, names[draw.integers(len(names))])
                    rows.append((describe(Block(inner, block.text, block.linked)), 0))
            chosen.append(rows)
        x, mask = _batch([np.array([r[0] for r in rows]) for rows in chosen])
        labels, known = np.zeros(mask.shape), np.zeros(mask.shape)
        for k, rows in enumerate(chosen):
            known[: len(rows), k] = [label is not None for _, label in rows]
            labels[: len(rows), k] = [label or 0 for _, label in rows]
        _, slopes = model.gradients(x, mask, labels, known)
        for p, g, m, v in zip(model.parts, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def extract(pages: list[str], model: Labeller) -> list[str]:
    """The main text of every page: the blocks labelled as such, joined by an empty line."""
    read = [read_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if read[k]), key=lambda k: len(read[k]))
    parts = Labeller([p.astype(np.float32) for p in model.parts])
    at = 0
    while at < len(order):
        take = at + 1
        while take < len(order) and (take + 1 - at) * len(read[order[take]]) <= 20_000:
            take += 1
        chosen = order[at:take]
        x, mask = _batch([np.array([describe(b) for b in read[k]]) for k in chosen])
        chance, _ = parts.scores(x.astype(np.float32), mask)
        for column, k in enumerate(chosen):
            out[k] = "\n\n".join(b.text for b, c in zip(read[k], chance[:, column], strict=False) if c >= 0.5)
        at = take
    return out


def train(pages: DataFrame, max_pages: int = 400) -> Labeller:
    """Train on a bounded sample of `pages(html)`, about `max_pages` chosen by a hash of the text."""
    total = pages.count()
    share = min(1.0, max_pages / max(1, total))
    sample = pages.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30))).where(F.length("html") < 100_000)
    return fit(sorted({row.html for row in sample.select("html").toLocalIterator() if row.html}))


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """(page_id, url, text) for every row of `pages(page_id, url, html)`.

    Null and empty pages, and pages without main text, give an empty text. Repeated rows each
    give a row. An empty table gives an empty result. Other columns are ignored.
    """
    parts = pages.sparkSession.sparkContext.broadcast(model.parts)  # a few thousand numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(parts.value)
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = extract([raw.decode("utf-8", "replace") for raw in utf8_column(part.column("html"))], labeller)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")
