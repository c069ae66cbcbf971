"""Vector codes and whitening against plain computations, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgepole.llm import queries, top_k, vector_codes, whitening


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by exhaustive search; vectors are ordered by id."""
    cut = np.array(vectors).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None, :] - books[None]) ** 2).sum(3)
        index = far.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = cut[index[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    return books, index, far.min(2).sum(1)


@pytest.mark.parametrize("spread", [2, 40, 5000])
def test_codes_match_exhaustive_search(spark, spread):
    draw = np.random.default_rng(spread)
    vectors = draw.integers(-spread, spread, (300, 12)).tolist()
    vectors[50:70] = [vectors[3]] * 20
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(900, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, error int").repartition(5)
    coded, books = vector_codes.compress(table, parts=4, entries=9, rounds=5)
    want_books, want_codes, want_errors = plain_codes(vectors, 4, 9, 5)
    got = sorted(coded.collect())
    assert books.tolist() == want_books.tolist()
    assert [r.code for r in got] == want_codes.tolist() and [r.error for r in got] == want_errors.tolist()


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, vector array<long>, label string"
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, "a")], schema))[0].count() == 0
    few = spark.createDataFrame([(None, [1, 2, 3], "a"), (2, [5], None), (2, [5], None), (3, [], "b")], schema)
    coded, books = vector_codes.compress(few, parts=2, entries=16)
    assert books.shape == (2, 4, 2)
    assert sorted((str(r.vec_id), r.error, r.label) for r in coded.select("vec_id", "error", F.coalesce("label", F.lit("-")).alias("label")).collect()) == [
        ("2", 0, "-"), ("2", 0, "-"), ("3", 0, "b"), ("None", 0, "a")]


@pytest.mark.parametrize("values", [[5.0, 3.0, 1.0, 0.5, 0.1], [4.0, 4.0, 4.0, 1.0, 1.0], [2.0, 2.0 - 1e-9, 2.0 - 2e-9, 1e-3, 0.0], [0.0] * 5])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(5, 5)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) * 50
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.allclose(found, np.array(values) * 100, rtol=1e-14, atol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-15 * 5
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * 5


def test_whitened_vectors(spark):
    draw = np.random.default_rng(1)
    numbers = (draw.normal(size=(400, 6)) * [90, 50, 40, 20, 5, 1]).round().astype(int).tolist()
    rows = [(i, v) for i, v in enumerate([*numbers, *[numbers[0]] * 300])] + [(None, numbers[1]), (5000, None)]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4), components=3).collect()
    distinct = np.array(sorted(set(map(tuple, numbers))))
    n, mean = len(distinct), distinct.mean(0)
    values, vectors = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    assert len(out) == 3 * 701 and {r.n for r in out} == {n} and out[0].identity_error < 1e-10
    for r in out:
        x = np.array(rows[r.vec_id][1] if r.vec_id is not None else numbers[1])
        assert int(r.deviation) == int(((n * x - distinct.sum(0)) ** 2).sum())
        assert abs(abs(r.whitened) - abs((x - mean) @ vectors[:, -r.component] / np.sqrt(values[-r.component]))) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    (same,) = whitening.whiten(spark.createDataFrame([(1, [7])], schema)).collect()
    assert same.whitened is None and same.deviation == 0 and same.explained == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [3 << 31, 0]), (2, [0, 1]), (3, [-(3 << 31)])], schema), components=1).collect()
    assert max(int(r.deviation) for r in huge) == (9 << 31) ** 2 + 1


def test_embedding_queries_on_whole_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [r for r in table if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    books, codes, errors = plain_codes([np.floor(np.array(r.embedding, np.float64) * 4096).astype(np.int64) for r in rows], 8, 16, 6)
    got = sorted(queries.embedding_codes(spark, small_dir).collect())
    assert [(r.vec_id, r.code, r.error) for r in got] == [
        (r.vec_id, "".join(f"{c:02x}" for c in code), error) for r, code, error in zip(rows, codes, errors.tolist(), strict=True)]
    total = {label: sum(e for r, e in zip(rows, errors.tolist(), strict=True) if r.label == label) for label in {r.label for r in rows}}
    assert [r.label_error for r in got] == [total[r.label] for r in rows]
    white = queries.whitened_embeddings(spark, small_dir)
    assert white.count() == 4 * len(rows) and white.agg(F.max("identity_error")).first()[0] < 1e-4


def test_search_sends_no_copies_through_the_driver(spark):
    vectors = spark.createDataFrame([(i, [i % 7, 3 - i % 5]) for i in range(60)], "vec_id long, vector array<long>")
    found = top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=3)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    numbers = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    for q in (0, 20, 40):
        best = sorted((-int(numbers[q] @ v), i) for i, v in numbers.items() if i != q)[:3]
        assert [(-r.score, r.vec_id) for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] == best
