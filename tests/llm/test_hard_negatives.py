"""Hard negatives against a brute-force search."""

import random

import numpy as np
import pytest

from kitemart.llm import hard_negatives as H

SCHEMA = "id long, vector array<long>, label int, note string"


def made_up_rows(count: int, width: int = 6) -> list[tuple]:
    """Small integer vectors in clusters, with ties, repeats and one frequent label."""
    rng = random.Random(5)
    centres = [[rng.randint(-9, 20) for _ in range(width)] for _ in range(7)]
    rows = [(i, [c + rng.randint(-2, 2) for c in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2]), "x") for i in range(count)]
    return [*rows, (count, rows[0][1], 1, None), (count + 1, [0] * width, 0, None), (count + 2, [1, 2], 0, None)]


def expected(rows: list[tuple], is_anchor, positives: int = 5, negatives: int = 10) -> set[tuple]:
    out = set()
    rows = [r for r in rows if None not in r[:3] and None not in r[1]]
    for anchor, vector, label, _ in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, v, other, _ in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("blocks", [(512, 8192), (7, 40)])
def test_same_as_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(H, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(H, "ROW_BLOCK", blocks[1])
    rows = [*made_up_rows(300), (None, [1] * 6, 0, None), (901, None, 0, None), (903, [1, None, 1, 1, 1, 1], 0, None),
            (905, [9] * 6, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = H.hard_negatives(table, table.where("id % 6 = 0")).collect()
    want = expected(rows, lambda i: i % 6 == 0)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, empty).count() == 0


def test_tree_bounds_leave_out_rows():
    rng = np.random.default_rng(3)
    anchors = rng.integers(-3, 4, (40, 8)) + 60.0
    rows = np.concatenate([rng.integers(-3, 4, (200, 8)), rng.integers(40, 60, (50, 8))]).astype(float)
    order, parent, edge = H.spanning_tree(anchors)
    assert sorted(order) == list(range(40)) and all(p < i for i, p in enumerate(parent))
    low, high = np.full(40, 20_000.0), np.full(40, 30_000.0)
    for place, (near, scores) in enumerate(H.scored_rows(anchors[order], parent, edge, low, high, rows)):
        exact = rows @ anchors[order[place]]
        assert set(np.flatnonzero((exact >= 20_000) & (exact <= 30_000))) <= set(near)
        assert (scores == exact[near]).all()
        assert len(near) <= 50
