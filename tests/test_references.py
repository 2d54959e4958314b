"""References between columns and the splitting of tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from reviewlake import schemas
from reviewlake.operators.network import coordinated_reviewers
from reviewlake.operators.references import find_references
from reviewlake.plans import dependencies
from reviewlake.plans.feeds import tables
from reviewlake.plans.normalization import normalize_tables, split_columns
from reviewlake.plans.warehouse import Warehouse
from tests.compare import bag
from tests.conftest import data_dir


def references_by_hand(plain):
    """``plain`` maps (table, column, type) to the column's values."""
    kept = {c: Counter(v.strip(" ") if isinstance(v, str) else v for v in vs if v is not None) for c, vs in plain.items()}
    keys = {c for c, vs in kept.items() if vs and max(vs.values()) == 1}
    found = set()
    for column, vs in kept.items():
        for key in keys - {column}:
            orphans = len(vs.keys() - kept[key].keys())
            if column[2] == key[2] and vs and orphans * 100 <= len(vs) * 5:
                found.add((*column[:2], *key[:2], len(vs), orphans))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_equal_brute_force(spark, scale):
    plain = {}
    for name, df in tables(spark, data_dir(scale)).items():
        rows = df.collect()
        for i, field in enumerate(df.schema):
            plain[name, field.name, field.dataType.simpleString()] = [r[i] for r in rows]
    found = {tuple(r) for r in dependencies.find_references(spark, data_dir(scale)).collect()}
    assert found == references_by_hand(plain)
    assert ("business_category", "business_id", "business", "business_id") in {f[:4] for f in found}


def test_references_allow_few_orphans_and_compare_whole_texts(spark):
    long = "x" * 100
    parent = spark.createDataFrame([(f"k{i}",) for i in range(18)] + [(long + "a",), (None,)], "id string")
    child = spark.createDataFrame([(f" k{i} ",) for i in range(18)] * 2 + [(long + "a",), ("orphan",)], "ref string")
    other = spark.createDataFrame([(f"k{i}",) for i in range(18)] * 2 + [(long + "b",), ("orphan",)], "ref string")
    found = find_references({"parent": parent, "child": child, "other": other}).collect()
    assert {tuple(r) for r in found} == {("child", "ref", "parent", "id", 20, 1)}
    assert find_references({"parent": parent.limit(0), "child": child.limit(0)}).count() == 0


def test_parts_store_each_fact_once_and_join_back(spark, scratch):
    rows = [(i, i % 7, (i % 7) % 3, None if i % 7 == 2 else f"c{i % 7}", i % 5) for i in range(60)] * 2
    df = spark.createDataFrame(rows, "id int, city int, state int, name string, stars int")
    wh = Warehouse(spark, scratch)
    found = {tuple(r.columns): (r["keys"], r.row_count) for r in normalize_tables({"t": df, "none": df.limit(0)}, wh).collect()}
    assert found == {("city", "state", "name"): (["city", "name"], 7), ("id", "city", "stars"): (["id"], 60)}
    parts = sorted((wh.read(f"normalized/t/{i}") for i in range(len(found))), key=lambda p: "id" not in p.columns)
    joined = parts[0]
    for part in parts[1:]:
        shared = [c for c in part.columns if c in joined.columns]
        assert len(shared) == 1
        joined = joined.alias("l").join(part.alias("r"), joined[shared[0]].eqNullSafe(part[shared[0]])).drop(part[shared[0]])
    assert bag(joined.select(df.columns).collect()) == bag(df.distinct().collect())


def test_splitting_follows_the_first_partial_determinant():
    determines = {"a": {"b"}, "b": set(), "c": {"a", "b", "d"}, "d": set()}
    assert split_columns("abcd", determines) == [["a", "b"], ["a", "c", "d"]]
    assert split_columns("cd", {"c": {"d"}, "d": {"c"}}) == [["c", "d"]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_coordinated_reviewers_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2016, 1, 1)
    visits = [(f"u{rng.randint(0, 14)}", rng.choice(["hot", "hot", *"abcdefgh"]), start + dt.timedelta(seconds=rng.randint(0, 150 * 86400)))
              for _ in range(220)]
    visits += [(u, b, start + dt.timedelta(days=30 * (u == "y") + k, seconds=late * (u == "y"))) for k, (b, late) in
               enumerate([("p", 0), ("q", 0), ("hot", 0), ("r", 1)]) for u in "xy"]  # exactly 30 days apart, and a second more
    visits += [(None, "a", start), ("u1", None, start), *visits[:30]]
    review = spark.createDataFrame([("r", b, u, 5.0, 0, 0, 0, "t", at) for u, b, at in visits], schemas.REVIEW)
    met = defaultdict(set)
    for u, b, at in visits:
        for v, c, then in visits:
            if None not in (u, v, b) and u < v and b == c and abs(at - then) <= dt.timedelta(days=30):
                met[u, v].add(b)
    expected = {(*pair, len(bs), tuple(sorted(bs))) for pair, bs in met.items() if len(bs) >= 3}
    assert ("x", "y", 3, ("hot", "p", "q")) in expected
    found = coordinated_reviewers(review).collect()
    assert len(found) == len(expected) and {(*r[:3], tuple(r[3])) for r in found} == expected
