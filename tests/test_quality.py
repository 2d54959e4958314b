"""Audits: strict mode, NULL handling and exact matching."""

from __future__ import annotations

import pytest

from reviewlake.operators import quality


def test_duplicate_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 2)], "k string, v int")
    got = {tuple(r.key_value): r.rows for r in quality.duplicate_keys(df, "t", ["k", "v"]).collect()}
    assert got == {("a", "1"): 2, ("b", None): 1}


def test_orphans_are_exact_and_skip_nulls(spark):
    parent = spark.createDataFrame([("X",), ("y",)], "id string")
    child = spark.createDataFrame([("X",), (" X",), ("x",), (None,), (" X",)], "ref string")
    got = {r.value: r.rows for r in quality.orphans(child, "ref", parent, "id", "c.ref").collect()}
    assert got == {" X": 2, "x": 1}


def test_strict_audit_raises(spark):
    business = spark.createDataFrame([("b1",), ("b1",)], "business_id string")
    tables = {"business": business}
    with pytest.raises(quality.AuditFailed):
        quality.audit_primary_keys(tables, keys={"business": ("business_id",)}, strict=True)
    clean = {"business": spark.createDataFrame([("b1",)], "business_id string")}
    assert quality.audit_primary_keys(clean, keys={"business": ("business_id",)}, strict=True).count() == 0


def test_domain_checks_flag_without_removing(spark):
    baskets = spark.createDataFrame(
        [("a" * 22, "Pizza", "Las Vegas"), ("b" * 21, "Pizza", "las vegas"), ("c" * 22, "Bars", None)],
        "business_id string, category string, city string")
    assert [r.business_id for r in quality.validate_id_length(baskets).collect()] == ["b" * 21]
    assert sorted(r.business_id for r in quality.validate_city_domain(baskets).collect()) == ["b" * 21, "c" * 22]
    assert baskets.count() == 3
