"""Repeated byte strings against a brute-force search, on small texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lodgepole.llm import byte_dedup
from lodgepole.llm.byte_dedup import COVERS


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        cut = {i + k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(length)}
        starts = sorted(i for i in cut if i - 1 not in cut)
        ends = sorted(i + 1 for i in cut if i + 1 not in cut)
        out.append((len(t), list(zip(starts, ends, strict=True)), bytes(b for i, b in enumerate(t) if i not in cut)))
    return out


def found(spark, texts, length):
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, part string, block int").repartition(3)
    out = sorted(byte_dedup.repeated_spans(rows, length).collect())
    assert [r.doc_id for r in out] == list(range(len(texts)))
    return [(r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in out]


def test_every_remainder_is_a_difference_of_the_cover():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [3, 10, 25, 100, 400])
def test_spans_match_brute_force(spark, length):
    draw = random.Random(length)

    def text(n: int) -> str:
        return "".join(draw.choice("abcdefgé€") for _ in range(n))

    shared = [text(draw.randint(length // 2, 3 * length)) for _ in range(8)]
    texts: list[str | None] = []
    for _ in range(60):
        parts = [draw.choice(shared)[draw.randint(0, length // 3) :] if draw.random() < 0.5 else text(draw.randint(0, length)) for _ in range(draw.randint(0, 6))]
        texts.append("".join(parts))
    texts += [None, "", "a", "a" * (length - 1), "b" * (length + 1), "c" * length, texts[3], texts[3], texts[5] + "!", "ab" * (2 * length), None]
    assert found(spark, texts, length) == brute_force(texts, length)


def test_long_texts_and_small_blocks(spark, monkeypatch):
    draw = random.Random(8)
    passage = "".join(draw.choice("xyz ") for _ in range(1000))
    long = "".join(draw.choice("abcd") for _ in range(1_200_000))
    texts = [long[:600_000] + passage + long[600_000:], "q" + passage[:450], passage[600:], "short"]
    out = found(spark, texts, 400)
    assert out[0][1] == [(600_000, 600_450), (600_600, 601_000)]
    assert [o[1] for o in out[1:]] == [[(1, 451)], [(0, 400)], []]
    monkeypatch.setattr(byte_dedup, "BLOCK_BYTES", 100)
    monkeypatch.setattr(byte_dedup, "GROUP_BYTES", 1000)
    monkeypatch.setattr(byte_dedup, "RANGE_NAMES", 300)
    short = [passage[i : i + 90] + passage[i + 40 : i + 70] for i in range(0, 900, 20)]
    assert found(spark, short, 30) == brute_force(short, 30)


def test_empty_table(spark):
    out = byte_dedup.repeated_spans(spark.createDataFrame([], "doc_id long, text string"))
    assert out.columns == ["doc_id", "n_bytes", "spans", "kept"] and out.count() == 0
