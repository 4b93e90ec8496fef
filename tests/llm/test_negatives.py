"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from primeledger.llm import negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def plain(rows, anchors, scale=256, margin=80, k=5):
    usable = {}
    for i, label, vector in sorted((r for r in rows if None not in r[:3] and None not in r[2] and
                                    np.isfinite(r[2]).all()), key=lambda r: (r[0], r[1], list(r[2]))):
        usable.setdefault(i, (label, np.floor(np.float32(vector).astype(float) * scale).astype(int)))
    out = []
    for a in anchors & usable.keys():
        label, anchor = usable[a]
        scored = sorted((-int(v @ anchor), i, other) for i, (other, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [(i, -n) for n, i, other in scored if other != label and margin * -p <= 100 * -n <= 100 * -p]
            out += [(a, positive, r + 1, i, -p, n) for r, (i, n) in enumerate(near[:k])]
    return sorted(out)


def found(spark, rows, anchors):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, negatives.hard_negatives(table, table.where(table.id.isin(list(anchors)))).collect()))


@pytest.mark.parametrize("spread,block", [(1.0, 16_384), (0.05, 16_384), (0.3, 100)])
def test_equals_scoring_every_pair(spark, monkeypatch, spread, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 5] + spread * rng.normal(size=12)).tolist()) for i in range(600)]
    rows += [(i + 1000, int(i % 3), rows[7][2]) for i in range(50)]  # equal scores
    anchors = set(range(0, 1050, 50))
    assert found(spark, rows, anchors) == plain(rows, anchors)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.8, 0.0]), (4, 1, None), (5, None, [1.0, 1.0]),
            (6, 1, [nan, 1.0]), (7, 1, [inf, 1.0]), (8, 1, [None, 1.0]), (9, 2, [0.85, -5.0]), (9, 2, [0.85, -5.0]),
            (3, 0, [0.7, 0.0]), (10, 0, [-1.0, 0.0])]
    got = found(spark, rows, {1, 4, 5, 10})
    assert got == plain(rows, {1, 4, 5, 10})
    assert found(spark, [], {1}) == [] == found(spark, rows, {4, 99})


def test_large_numbers_and_vectors_of_several_lengths(spark):
    rows = [(1, 0, [3e4, 1.0, 2.0]), (2, 0, [2e4, 1.0]), (3, 1, [1.9e4]), (4, 1, [1.7e4, 0.0, 1.0])]
    padded = [(i, label, v + [0.0] * (3 - len(v))) for i, label, v in rows]
    assert found(spark, rows, {1, 3}) == plain(padded, {1, 3}) != []


def test_the_walk_skips_cells_that_cannot_matter():
    rng = np.random.default_rng(2)
    centres = 1000 * rng.normal(size=(16, 8))
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(1600, 8))
    books = negatives.fit_codebooks(vectors)
    index = negatives.MultiIndex(np.arange(1600), np.zeros(1600, int), vectors, books)
    first, second = index.bounds(vectors[:1])
    scores = index.vectors @ vectors[0]
    cells = list(index.walk(first[0], second[0]))
    assert [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    assert all(scores[i:j].max() <= bound for bound, i, j in cells)
    assert sum(j - i for _, i, j in cells) == 1600
