"""Faulty lines and rows, colliding hashes, and feeds that give no result.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import parse_time
from reviewlake.operators import dependencies
from reviewlake.plans import load, mining
from reviewlake.sources.jsonl import scan_jsonl
from tests.conftest import data_dir


@pytest.mark.parametrize("line", ['{"a":"1"} {"a":"2"}', '{"a":"1"} junk', '[{"a":"1"}]', "7", "", '{"a":'])
def test_a_line_that_is_not_one_object_fails(spark, scratch, line):
    spark.createDataFrame([('{"a":"0"}',), (line,)], "value string").coalesce(1).write.text(f"{scratch}/x")
    schema = spark.createDataFrame([], "a string").schema
    for action in ("count", "collect"):
        with pytest.raises(Exception, match="not one JSON object"):
            getattr(scan_jsonl(spark, f"{scratch}/x", schema), action)()


def test_time_with_a_line_break_is_refused(spark):
    df = spark.createDataFrame([("2020-01-02 03:04:05\n",), ("2020-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in df.select(parse_time(F.col("t"))).collect()] == [True, False]


def test_colliding_hashes_change_no_dependency(spark, monkeypatch):
    df = spark.createDataFrame([("aa", "x", 1), ("bb", "y", 2), ("aa", "x", 1), ("cc", "x", None), (None, "y", 3)],
                               "k string, v string, n int")
    monkeypatch.setattr(dependencies, "_first_hash", lambda c: F.length(c).cast("long"))
    encoded = dependencies.encode(df)
    assert not [f for f in encoded.table.schema if f.dataType.typeName() == "string"]
    assert len(encoded.parts["k"]) == 2
    values = [tuple(r) for r in encoded.table.select(*encoded.parts["k"]).collect()]
    assert len(set(values)) == 4 and values.count((None, None)) == 1


def test_rules_of_feeds_without_frequent_sets_are_empty(spark):
    assert mining.city_rule_mining(spark, data_dir("sf0.001")).count() == 0


def test_member_rows_are_loaded_or_quarantined_once(spark, scratch):
    from reviewlake.schemas import FEEDS

    names = ["user_id", "member_since", "elite"]
    rows = spark.createDataFrame([("u1", "2020-01-02 03:04:05", "2019,x"), ("u2", "soon", ""), ("u3", "2020-01-02 03:04:05", "")],
                                 ", ".join(f"{n} string" for n in names))
    rows.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in FEEDS["member_feed"]]).write.parquet(f"{scratch}/member_feed.parquet")
    table = load.ingest_user(spark, scratch)
    root = table.inputFiles()[0].split("/tables/")[0]
    refused = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/quarantine")
    assert (table.count(), refused.count()) == (2, 1)
