"""Hard negatives against brute force, and the bounds behind them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import hard_negatives
from tests.llm.rows import frame

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, every, positives=5, negatives=3):
    kept = {}
    for i, label, v in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        own = (label, v)
        kept[i] = max(kept.get(i, own), own)
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in kept.items()}

    def scores(a, same):
        label, v = whole[a]
        return sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i) for i, (other, w) in whole.items()
                      if i != a and len(w) == len(v) and (other == label) == same)

    out = []
    for a in whole:
        if a % every:
            continue
        others = scores(a, False)
        for p, positive in scores(a, True)[:positives]:
            fit = [(n, i) for n, i in others if -50 * p <= -100 * n <= -95 * p][:negatives]
            out += [(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def random_rows(count, length, labels, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    found = [(i, int(rng.integers(labels)), [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=length) * (i % 4)) / 5])
             for i in range(count)]
    return found + [(count + i, label, v) for i, (_, label, v) in enumerate(found[:count // 5])]  # copies, for ties


@pytest.mark.parametrize("length,labels", [(24, 4), (64, 2), (3, 40)])
def test_equal_to_brute_force(spark, monkeypatch, length, labels):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 70 * length)  # several blocks of rows and of anchors
    rows = random_rows(300, length, labels, seed=length)
    found = hard_negatives.mine(frame(spark, rows, SCHEMA), F.col("vec_id") % 3 == 0)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 3)


def test_odd_rows(spark):
    rows = random_rows(60, 8, 3, seed=1)
    rows += [(None, 1, [1.0] * 8), (201, None, [1.0] * 8), (202, 1, None), (203, 1, [float("nan")] * 8), (204, 1, []),
             (205, 2, []), (206, 1, []), (207, 1, [float("inf")] + [0.0] * 7), (208, 1, [None] + [0.0] * 7), (210, 1, [0.0] * 8),
             (3, 2, [2.0] * 8), (3, 2, [2.0] * 8), (4, 0, [9e6] * 8), (212, 1, [1.0, 2.0])]
    docs = frame(spark, [(*r, "x") for r in rows], SCHEMA + ", label_2 string").withColumnRenamed("label_2", "score")
    found = hard_negatives.mine(docs, F.col("vec_id") % 2 == 0)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 2)


def test_empty_table(spark):
    assert hard_negatives.mine(frame(spark, [], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("segments", [1, 4, 7])
def test_summaries_bound_every_score(segments):
    rng = np.random.default_rng(segments)
    a, b = rng.integers(-300, 300, (40, 33)), rng.integers(-20, 300, (50, 33))
    (mean_a, spread_a), (mean_b, spread_b) = (hard_negatives.summary(x, segments) for x in (a, b))
    middle, spread = mean_a @ mean_b.T, spread_a @ spread_b.T
    assert (np.abs(a @ b.T - middle) <= spread).all()
