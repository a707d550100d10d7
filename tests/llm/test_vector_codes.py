"""Vector codes against plain K-Means rounds over all vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cartwise.llm import vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int, scale: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    codes, error, books = [], 0, []
    for part in np.split(np.floor(vectors * scale).astype(np.int64), parts, axis=1):
        book = part[:entries].copy()
        for i in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            own = distance.argmin(axis=1)
            for j in range(len(book)) if i < rounds else ():
                if (own == j).any():
                    book[j] = part[own == j].sum(axis=0) // (own == j).sum()
        codes.append(own)
        error = error + distance.min(axis=1)
        books.append(book)
    return np.column_stack(codes), error, books


def test_tree_nodes_cover_their_points():
    points = np.unique(np.random.default_rng(3).integers(-40, 40, (3000, 3)), axis=0)
    tree, order = vector_codes.cover_tree(points, np.ones(len(points), np.int64))
    assert sorted(order) == list(range(len(points))) and (tree.points == points[order]).all()
    for i in range(len(tree.centre)):
        own = tree.points[tree.start[i]:tree.end[i]]
        assert np.sqrt(((own - tree.points[tree.centre[i]]) ** 2).sum(axis=1)).max() <= tree.radius[i] + 1e-9
        below = range(tree.child[i], tree.child[i] + tree.children[i])
        assert not below or [tree.start[c] for c in below] + [tree.end[i]] == [tree.start[i]] + [tree.end[c] for c in below]


@pytest.mark.parametrize("spread", [1.0, 0.002])  # the small one leaves few different parts and many ties
def test_codes_equal_plain_rounds(spark, spread):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(1200, 12)) * spread + rng.integers(0, 3, (1200, 1)) * spread).astype(np.float32)
    vectors[300:700] = vectors[300]
    odd = [(-5, None, 1), (-4, [], 1), (-3, [float("nan")] * 12, 1), (-2, [None, 1.0] * 6, 1), (5000, [1.0, 2.0], 1), (-1, [float("inf")] * 12, 1)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS code")
    codes, books = vector_codes.compress_vectors(table.repartition(5), parts=4, entries=9, rounds=5, scale=1000)
    got = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    want_codes, want_error, want_books = plain_codes(vectors.astype(np.float64), 4, 9, 5, 1000)
    assert all((a == b).all() for a, b in zip(books, want_books))
    assert got == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(want_codes, want_error))}


def test_all_embeddings_are_coded(spark, small_dir):
    got = {r.vec_id: r for r in vector_codes.embedding_codes(spark, small_dir).collect()}
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, error, books = plain_codes(np.array([r.embedding for r in rows]), 8, 16, 6, 4096)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, error):
        by_label[r.label] = by_label.get(r.label, 0) + int(e)
    assert len(got) == len(rows)
    for r, c, e in zip(rows, codes, error):
        assert tuple(got[r.vec_id])[1:] == ("".join(f"{x:02x}" for x in c), e, by_label[r.label], digest)


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(none)
    assert codes.count() == 0 and books == []
