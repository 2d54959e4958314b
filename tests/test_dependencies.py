"""Dependency discovery equals a brute-force check of every candidate."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest

from reviewlake.operators import dependencies as fd
from reviewlake.plans.feeds import table, tables
from tests.conftest import data_dir


def brute_force(pdf, nulls_equal_level2: bool):
    """Level-1 (NULL as value) and level-2 dependencies, one query per candidate."""
    con = duckdb.connect()
    con.register("t", pdf)
    cols = list(pdf.columns)

    def q(name):
        return f'"{name}"'

    def holds(lhs, rhs, null_is_value):
        dep = f"[{q(rhs)}]" if null_is_value else q(rhs)
        keys = ", ".join(q(c) for c in lhs)
        sql = f"SELECT count(*) FROM (SELECT {keys} FROM t GROUP BY {keys} HAVING count(DISTINCT {dep}) > 1)"
        return con.execute(sql).fetchone()[0] == 0

    if len(pdf) == 0:
        return set(), set()
    single = {(x, a) for x in cols for a in cols if x != a and holds([x], a, True)}
    pairs = set()
    for x1, x2 in combinations(cols, 2):
        for a in cols:
            if a in (x1, x2) or (x1, a) in single or (x2, a) in single:
                continue
            if holds([x1, x2], a, nulls_equal_level2):
                pairs.add((x1, x2, a))
    return single, pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_dependencies_match_brute_force(spark, scale):
    review = table(spark, data_dir(scale), "review")
    pdf = review.toPandas()
    single_ref, pairs_ref = brute_force(pdf, nulls_equal_level2=False)
    _, pairs_eq = brute_force(pdf, nulls_equal_level2=True)
    got_single = {(r.lhs[0], r.rhs) for r in fd.fd_single_column(review, "review").collect()}
    got_pairs = {(r.lhs[0], r.lhs[1], r.rhs) for r in fd.fd_minimal_pairs(review, "review").collect()}
    got_eq = {(r.lhs[0], r.lhs[1], r.rhs)
              for r in fd.fd_minimal_pairs(review, "review", nulls=fd.NULLS_EQUAL).collect()}
    assert got_single == single_ref
    assert got_pairs == pairs_ref
    assert got_eq == pairs_eq
    assert got_eq <= got_pairs


def test_null_handling_fixture(spark):
    rows = [(1, "x", "p"), (1, "x", None), (2, "x", "q"), (2, "y", "q"), (3, "y", "p")]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    assert fd.fd_single_column(df, "t").count() == 0
    ref = {(tuple(r.lhs), r.rhs) for r in fd.fd_minimal_pairs(df, "t").collect()}
    eq = {(tuple(r.lhs), r.rhs) for r in fd.fd_minimal_pairs(df, "t", nulls=fd.NULLS_EQUAL).collect()}
    assert (("b", "c"), "a") in ref and (("b", "c"), "a") in eq
    assert (("a", "b"), "c") in ref and (("a", "b"), "c") not in eq


def test_empty_table_gives_nothing(spark):
    df = spark.createDataFrame([], "a int, b string, c double")
    assert fd.fd_single_column(df, "t").count() == 0
    assert fd.fd_minimal_pairs(df, "t").count() == 0


def test_constant_column_is_determined_by_every_column(spark):
    df = spark.createDataFrame([(1, "k"), (2, "k"), (3, "k")], "a int, b string")
    got = {(r.lhs[0], r.rhs) for r in fd.fd_single_column(df, "t").collect()}
    assert got == {("a", "b")}


def test_typed_comparison_text_exact(spark):
    # 'A' and 'A ' differ, so b does not determine c
    df = spark.createDataFrame([("k", "A"), ("k", "A "), ("m", "B")], "b string, c string")
    got = {(r.lhs[0], r.rhs) for r in fd.fd_single_column(df, "t").collect()}
    assert got == {("c", "b")}


def test_schema_report_levels(spark):
    df = spark.createDataFrame([(1, "x", "p"), (2, "x", "p"), (3, "y", "q")], "a int, b string, c string")
    two = spark.createDataFrame([(1, "x"), (2, "x")], "a int, b string")
    rows = fd.fd_schema_report({"three": df, "two": two}).collect()
    levels = {(r.table_name, r.level) for r in rows}
    assert ("two", 2) not in levels
    assert {r.level for r in rows} <= {1, 2}


@pytest.mark.parametrize("seed", [5, 13, 34])
def test_random_tables_match_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    n = rng.randint(5, 40)
    rows = []
    for _ in range(n):
        a = rng.choice([1, 2, 3, None])
        rows.append((a, rng.choice(["x", "y", None]), rng.choice([0.5, 1.5, None]),
                     None if a is None else f"k{a}", "const"))
    rows += rows[: rng.randint(0, 3)]  # repeated rows
    df = spark.createDataFrame(rows, "a int, b string, c double, d string, e string")
    pdf = df.toPandas()
    single_ref, pairs_ref = brute_force(pdf, nulls_equal_level2=False)
    _, pairs_eq = brute_force(pdf, nulls_equal_level2=True)
    assert {(r.lhs[0], r.rhs) for r in fd.fd_single_column(df, "t").collect()} == single_ref
    assert {(r.lhs[0], r.lhs[1], r.rhs) for r in fd.fd_minimal_pairs(df, "t").collect()} == pairs_ref
    assert {(r.lhs[0], r.lhs[1], r.rhs)
            for r in fd.fd_minimal_pairs(df, "t", nulls=fd.NULLS_EQUAL).collect()} == pairs_eq


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_of_all_tables_match_brute_force(spark, scale):
    loaded = {name: df.toPandas() for name, df in tables(spark, data_dir(scale)).items()}
    frames = tables(spark, data_dir(scale))
    expected, near = set(), set()
    for name, pdf in loaded.items():
        single, pairs = brute_force(pdf, nulls_equal_level2=False)
        expected |= {(name, (x,), a, 1) for x, a in single} | {(name, (x1, x2), a, 2) for x1, x2, a in pairs}
        con = duckdb.connect()
        con.register("t", pdf)
        for x in pdf.columns:
            for a in pdf.columns:
                if x != a:
                    n = len(pdf) - con.execute(f'SELECT coalesce(sum(n), 0) FROM (SELECT max(n) AS n FROM (SELECT "{x}" AS x, count(*) AS n '
                                               f'FROM t GROUP BY "{x}", "{a}") GROUP BY x)').fetchone()[0]
                    if 0 < 100 * n <= len(pdf):
                        near.add((name, (x,), a, n, len(pdf)))
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in fd.fd_schema_report(frames).collect()} == expected
    assert near and {(r[0], tuple(r[1]), *r[2:]) for r in fd.near_dependencies(frames).collect()} == near


def test_colliding_hashes_keep_results_and_hash_aggregation(spark, monkeypatch):
    rows = [(i, f"a{i % 7}", f"b{i % 7 if i else 3}", None if i % 7 == 2 else "c") for i in range(300)]
    df = spark.createDataFrame(rows, "i int, a string, b string, c string")

    def results():
        return ([sorted((*r.lhs, r.rhs) for r in found.collect()) for found in (fd.fd_single_column(df, "t"), fd.fd_minimal_pairs(df, "t"))],
                sorted(map(str, fd.near_dependencies({"t": df}).collect())))

    before = results()
    assert before[1]
    monkeypatch.setattr(fd, "_first_hash", lambda value: fd.F.xxhash64(value) % 2)
    monkeypatch.setattr(fd, "encode", lambda df, encode=fd.encode: encode(df.select(df.i.cast("string"), "a", "b", "c")))
    assert results() == before
    table = fd.encode(df)
    assert all(len(parts) == 2 for c, parts in table.parts.items() if c != "c")
    plan = fd.broken_sets(table, [("a", "b")], table.columns)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("nulls", [fd.NULLS_IGNORED, fd.NULLS_EQUAL])
def test_large_tables_group_all_rows_for_few_candidates(spark, monkeypatch, nulls):
    rows = [(i % 40, i // 40, i % 3, (i % 40) * (i // 40) if i else -1, None if i == 7 else i % 2) for i in range(1600)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    expected = sorted((*r.lhs, r.rhs) for r in fd.fd_minimal_pairs(df, "t", nulls).collect())
    assert expected
    tested = []

    def violations(table, determinants, dependents, test=fd._violations):
        tested.append((table.table.count(), table.table.rdd.getNumPartitions(), len(determinants)))
        return test(table, determinants, dependents)

    monkeypatch.setattr(fd, "_violations", violations)
    monkeypatch.setattr(fd, "ROWS_PER_TASK", 100)
    assert sorted((*r.lhs, r.rhs) for r in fd.fd_minimal_pairs(df, "t", nulls).collect()) == expected
    whole = [(parts, sets) for count, parts, sets in tested if count == len(rows)]
    assert all(parts >= 16 for parts, _ in whole) and sum(sets for _, sets in whole) < 15


@pytest.mark.parametrize("nulls", [fd.NULLS_IGNORED, fd.NULLS_EQUAL])
def test_nearly_unique_columns_are_tested_on_their_repeated_values(spark, monkeypatch, nulls):
    rows = [(None if i in (3, 4) else i // 2 if i < 20 else i, i % 5, None if i == 8 else i // 2 % 3, i % 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    single = sorted((*r.lhs, r.rhs) for r in fd.fd_single_column(df, "t").collect())
    pairs = sorted((*r.lhs, r.rhs) for r in fd.fd_minimal_pairs(df, "t", nulls).collect())
    assert pairs
    tested = []

    def violations(table, determinants, dependents, test=fd._violations):
        tested.append((table.table.count(), determinants))
        return test(table, determinants, dependents)

    monkeypatch.setattr(fd, "_violations", violations)
    monkeypatch.setattr(fd, "ROWS_PER_TASK", 100)
    assert sorted((*r.lhs, r.rhs) for r in fd.fd_single_column(df, "t").collect()) == single
    assert sorted((*r.lhs, r.rhs) for r in fd.fd_minimal_pairs(df, "t", nulls).collect()) == pairs
    assert max(count for count, sets in tested if any("a" in det for det in sets)) <= 20
