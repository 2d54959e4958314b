"""Randomised checks of the running-total cut and of null removal."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.documents import clean_document
from reviewlake.operators.cutoff import first_over_budget


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_cut_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 60)
    keys = rng.sample(range(1000), n)
    rows = [(f"k{k:04d}", rng.randint(1, 9)) for k in keys]
    df = spark.createDataFrame(rows, "key string, w long")
    total = sum(w for _, w in rows)
    for budget in (0, 1, total // 3, total // 2, total - 1, total, total + 5):
        found = first_over_budget(df, ["key"], "w", budget, ranges=rng.randint(1, 6))
        running, expected = 0, None
        for key, w in sorted(rows):
            if running + w > budget:
                expected = (key, running)
                break
            running += w
        got = None if found is None else (found[0]["key"], found[1])
        assert got == expected


def _reference_clean(value):
    if isinstance(value, dict):
        kept = {k: _reference_clean(v) for k, v in value.items()}
        kept = {k: v for k, v in kept.items() if v is not None}
        return kept or None
    if isinstance(value, list):
        kept = [_reference_clean(v) for v in value]
        kept = [v for v in kept if v is not None]
        return kept or None
    return value


def test_clean_matches_python_definition_and_is_idempotent(spark):
    rng = random.Random(7)
    schema = "a int, s string, l array<int>, o struct<x:int,y:int>"
    docs = []
    for _ in range(200):
        o = rng.choice([None, {"x": rng.choice([None, 1]), "y": rng.choice([None, 2])}])
        docs.append({"a": rng.choice([None, 0, 5]), "s": rng.choice([None, "", " ", "t"]),
                     "l": rng.choice([None, [], [None], [1, None, 2]]), "o": o})
    raw = spark.createDataFrame([(json.dumps(d),) for d in docs], "j string")
    df = raw.select(F.from_json("j", schema).alias("r")).select("r.*")
    once = [json.loads(r.doc) for r in df.select(clean_document(df).alias("doc")).collect()]
    expected = [(_reference_clean(d) or {}) for d in docs]
    assert sorted(map(json.dumps, once)) == sorted(map(json.dumps, expected))
    again = spark.createDataFrame([(json.dumps(d),) for d in once], "j string") \
        .select(F.from_json("j", schema).alias("r")).select("r.*")
    twice = [json.loads(r.doc) for r in again.select(clean_document(again).alias("doc")).collect()]
    assert sorted(map(json.dumps, twice)) == sorted(map(json.dumps, once))


def test_split_pieces_rejoin_to_the_text(spark):
    from reviewlake.functions import split_pieces, trim_spaces

    rng = random.Random(11)
    alphabet = ["a", "B", " ", ",", "\t", "é", "&", "'"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", "t", split_pieces(F.col("t")).alias("p"),
                     F.transform(split_pieces(F.col("t")), trim_spaces).alias("q")).collect()
    for r in rows:
        if r.t == "":
            assert r.p is None
        else:
            assert ",".join(r.p) == r.t
            assert r.q == [piece.strip(" ") for piece in r.t.split(",")]
