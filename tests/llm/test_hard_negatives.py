"""Hard negatives against all pairs, and the curve that orders the blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string"


def _expected(rows):
    valid = {
        r[0]: (r[2], np.array([math.floor(np.float64(np.float32(x)) * 256) for x in r[1]]))
        for r in rows
        if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    }
    result = []
    for anchor, (label, vector) in valid.items():
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), other) for other, (_, v) in valid.items() if len(v) == len(vector))
        positives = [(s, o) for s, o in scored if valid[o][0] == label and o != anchor][:5]
        for score, positive in positives:
            window = [
                (s, o) for s, o in scored if valid[o][0] != label and 30 * -score <= 100 * -s <= 90 * -score
            ]
            result += [
                (anchor, positive, rank, other, -score, -s) for rank, (s, other) in enumerate(window[:10], 1)
            ]
    return sorted(result)


def _same(spark, rows):
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "STEP_ANCHORS", 7)
    monkeypatch.setattr(hn, "PASS_ANCHORS", 30)


def test_all_pairs(spark, small_blocks):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12))
    rows = []
    for i in range(600):
        label = int(rng.integers(0, 4))
        vector = centres[label if rng.random() < 0.7 else 0] + rng.normal(size=12) * 0.4
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), label, "a", "b"))
    _same(spark, rows + [(1000 + i, rows[0][1], 1, "a", "b") for i in range(120)])


def test_odd_rows(spark, small_blocks):
    rows = [
        (0, [1.0, 0.5], 1, "", ""),
        (1, [1.0, 0.4], 1, "", ""),
        (2, [0.5, 0.4], 2, "", ""),
        (3, [0.5, 0.4], 2, "", ""),
        (4, [0.5, None], 2, "", ""),
        (5, [0.5, float("nan")], 2, "", ""),
        (6, [float("inf"), 0.1], 2, "", ""),
        (7, None, 2, "", ""),
        (8, [0.5, 0.4], None, "", ""),
        (None, [0.5, 0.4], 2, "", ""),
        (9, [0.5, 0.4, 0.1], 2, "", ""),
        (11, [0.0, 0.0], 2, "", ""),
        (10, [-1.0, 0.0], 2, "", ""),
        (12, [], 2, "", ""),
        (20, [], 1, "", ""),
    ]
    _same(spark, rows)
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hn.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
