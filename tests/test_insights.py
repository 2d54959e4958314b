"""Influence and predictions against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from reviewlake import schemas
from reviewlake.operators import network, scorecards
from reviewlake.plans import insights, prediction
from reviewlake.plans.warehouse import Warehouse
from tests.conftest import data_dir


def influence_by_hand(users, friends):
    place = {u: i for i, u in enumerate(users)}
    n = len(users)
    passed = np.zeros((n, n))
    for u in users:
        named = {f for a, f in friends if a == u and f in place and f != u}
        for f in named or place:
            passed[place[f], place[u]] = 1 / (len(named) or n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - .85 * passed, np.full(n, .15)), strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_equals_the_exact_solution(spark, seed):
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(30)]
    friends = [(a, rng.choice([*users[:4], *users, "unknown", ""])) for a in users[:24] for _ in range(rng.randint(1, 5))]
    friends += [(u, "u0") for u in users[5:20]] + friends[:3]
    found = network.user_influence(spark.createDataFrame([(u,) for u in users], "user_id string"),
                                   spark.createDataFrame(friends, schemas.USER_FRIEND)).collect()
    expected = influence_by_hand(users, friends)
    assert {r.user_id for r in found} == set(users)
    for r in found:
        assert r.influence == pytest.approx(expected[r.user_id], rel=1e-3)
        assert r.named_by == len({a for a, f in friends if f == r.user_id and a != f})


def test_influence_of_no_users(spark):
    none = spark.createDataFrame([], schemas.USER_FRIEND)
    assert network.user_influence(none.select("user_id"), none).count() == 0


def test_predictions_beat_the_mean_and_reach_everyone(spark):
    found = insights.predict_stars(spark, data_dir("sf0.1")).toPandas()
    assert found.prediction.between(1, 5).all()
    assert (found.groupby(["user_id", "business_id"]).prediction.nunique() == 1).all()
    mean = found[~found.held_out].stars.mean()
    for held_out, most in ((False, .98), (True, 1.1)):
        own = found[found.held_out == held_out]
        error, plain = (((p - own.stars) ** 2).mean() ** .5 for p in (own.prediction, mean))
        assert len(own) >= 1000 and error <= most * plain


def test_held_out_ratings_do_not_reach_the_model(spark, scratch):
    def predicted(last, name):
        rows = [("r", b, u, s, 0, 0, 0, "t", dt.datetime(year, 1, 1)) for b, u, s, year in
                [("b", "u", 5.0, 2015), ("c", "u", 2.0, 2016), ("b", "v", 4.0, 2017), ("new", "other", last, 2018), ("b", "u", None, 2015)]]
        review = spark.createDataFrame(rows, schemas.REVIEW)
        wh = Warehouse(spark, f"{scratch}/{name}")
        found = prediction.predict_stars(review, wh, insights.TRAINED_UNTIL).collect()
        assert {r.held_out for r in wh.read("errors").collect()} == {True, False}
        return {(r.user_id, r.business_id, r.held_out): r.prediction for r in found}

    one = predicted(1.0, "a")
    assert one == predicted(5.0, "b") and len(one) == 4
    assert one["other", "new", True] == pytest.approx(11 / 3)


def test_words_of_any_script_count_once_a_review(spark):
    rows = [("r1", "b", "u", 5.0, 0, 0, 0, "Don't DON'T naïve! 好吃2good\U0001f600", dt.datetime(2015, 1, 1)),
            ("r1", "b", "u", 5.0, 0, 0, 0, "Don't DON'T naïve! 好吃2good\U0001f600", dt.datetime(2015, 1, 1)),
            ("r2", "b", "u", 2.0, 0, 0, 0, "don", dt.datetime(2015, 1, 1)), ("r3", "b", "u", 2.0, 0, 0, 0, "", dt.datetime(2015, 1, 1)),
            ("r4", "b", "u", None, 0, 0, 0, "no", dt.datetime(2015, 1, 1)), ("r5", "b", "u", 1.0, 0, 0, 0, None, dt.datetime(2015, 1, 1))]
    found = scorecards.rating_words(spark.createDataFrame(rows, schemas.REVIEW)).collect()
    assert {tuple(r) for r in found} == {("don", 2, 3.5), ("t", 1, 5.0), ("naïve", 1, 5.0), ("好吃", 1, 5.0), ("good", 1, 5.0)}
