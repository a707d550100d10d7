"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from cartwise.llm import hard_negatives as mining


def plain_negatives(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> set[tuple]:
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    label, out = {i: lab for i, _, lab in rows}, set()
    for a in anchors & set(whole):
        score = {i: sum(x * y for x, y in zip(whole[a], w)) for i, w in whole.items() if i != a and len(w) == len(whole[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fits = [n for n in order if label[n] != label[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("largest", [3, 900, 40_000, 60_000_000])  # two fields in a double, two in 64 bits, wide numbers
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 40)) for n in (7, 101))
    assert (mining.packed_products(a, b) == a @ b.T).all()
    assert (mining.packed_products(a * 0, b[:1] * 0) == 0).all()


@pytest.mark.parametrize("block", [50_000, 9])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 6)) * 0.3 + rng.normal(size=(5, 6))[rng.integers(0, 5, 700)]
    vectors[200:420] = vectors[200]  # many equal scores
    vectors[1:4] = 0
    rows = [(i, v.astype(np.float32).tolist(), int(i * 7 % 5 if i % 3 else i % 2)) for i, v in enumerate(vectors)]
    rows += [(700 + i, [1.0, float(i)], i % 2) for i in range(9)]  # of another length
    odd = [(900, None, 1), (910, [], 1), (920, [float("nan")] * 6, 1), (930, [None] * 6, 1), (940, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[50:60] * 12 + odd], "vec_id long, embedding array<float>, label int, score string")
    got = mining.hard_negatives(table.repartition(6), table.where("vec_id % 10 = 0"), positives=3, negatives=7)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = got.collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(rows, set(range(0, 1000, 10)), 3, 7)
    assert mining.hard_negatives(table.where("vec_id < 0"), table).count() == 0
    assert mining.hard_negatives(table, table.where("vec_id < 0")).count() == 0


def test_all_embeddings_are_searched(spark, small_dir):
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").dropna().collect()]
    got = {tuple(r) for r in mining.embedding_hard_negatives(spark, small_dir).collect()}
    assert got and got == plain_negatives(rows, {i for i, _, _ in rows if i % 100 == 0}, 5, 10)
