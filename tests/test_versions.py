"""Checked loads, table versions and merges of late deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators.quality import AuditFailed
from reviewlake.operators.upsert import VersionedStore
from reviewlake.plans.strict_load import load_checked, stored_table, strict_load
from reviewlake.plans.upserts import merge_review_delivery
from reviewlake.versions import VersionedTable


def test_a_version_is_visible_only_once_published(spark, scratch):
    table = VersionedTable(spark, scratch + "/t", schemas.USER_ELITE)
    first = table.stage(spark.createDataFrame([("a", 2010)], schemas.USER_ELITE))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(first)
    table.stage(spark.createDataFrame([("b", 2011)], schemas.USER_ELITE))  # as after a stop before publishing
    assert [tuple(r) for r in table.read().collect()] == [("a", 2010)]


def write_feeds(spark, folder, businesses, users, tips):
    """Small feeds, made up for the test."""
    rows = {
        "biz_feed": [(b, "name", "Phoenix", "AZ", "85001", 1.0, 2.0, 4.0, 3, "Food") for b in businesses],
        "member_feed": [(u, "n", 1, "2010-01-01 00:00:00", 0, 0, 0, 0, None, 4.0, "2012", "") for u in users],
        "review_feed": [], "checkin_feed": [(businesses[0], "2015-02-14 10:00:00")],
        "tip_feed": [(b, u, f"text {i}", "2015-01-01 00:00:00", 0) for i, (b, u) in enumerate(tips)]}
    for name, own in rows.items():
        spark.createDataFrame(own, schemas.FEEDS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_refused_table_keeps_its_earlier_version(spark, scratch):
    sound = write_feeds(spark, scratch + "/1", ["b1", "b2"], ["u1"], [("b1", "u1")])
    root = scratch + "/tables"
    assert all(r.published for r in load_checked(spark, sound, root).collect())
    # a parent with a repeated key, and a child that names no parent
    faulty = write_feeds(spark, scratch + "/2", ["b1", "b1", "b3"], ["u1", "u2"], [("b1", "u1"), ("b9", "u2"), ("b9", "u8")])
    found = {r.table_name: tuple(r)[1:] for r in load_checked(spark, faulty, root).collect()}
    assert found["business"] == (3, 1, 0, False)
    assert found["tip"] == (3, 0, 2, False)
    assert found["user_table"] == (2, 0, 0, True)
    assert len(found) == 8 and sum(not r[3] for r in found.values()) == 2
    counts = {name: stored_table(spark, root, name).read().count() for name in ("business", "tip", "user_table")}
    assert counts == {"business": 2, "tip": 1, "user_table": 2}
    with pytest.raises(AuditFailed):
        load_checked(spark, faulty, root, strict=True)


def delivery(spark, rows):
    return spark.createDataFrame([(i, "b", "u", s, 0, 0, 0, "t", d) for i, s, d in rows], schemas.REVIEW_FEED)


def test_merging_late_reviews(spark, scratch):
    def table():
        return {r.review_id: (r.stars, str(r.review_date)[:10]) for r in
                VersionedStore(spark, scratch + "/r/review", schemas.REVIEW, "review_id", "review_date").read().collect()}

    def merge(rows, number):
        found = merge_review_delivery(spark, delivery(spark, rows), scratch + "/r", number)
        day = F.date_format
        return {tuple(r) for r in found.select("review_id", "action", day("old_date", "dd"), day("new_date", "dd")).collect()}

    merge([("a", 1.0, "2015-01-05 00:00:00"), ("b", 1.0, "2015-01-05 00:00:00"), ("x", 1.0, "2015-01-01 00:00:00")], 0)
    late = [("a", 2.0, "2015-01-06 00:00:00"), ("a", 3.0, "2015-01-07 00:00:00"), ("b", 5.0, "2015-01-05 00:00:00"),
            ("c", 4.0, "2015-01-01 00:00:00"), ("d", 4.0, "unknown")]
    report = {("a", "updated", "05", "07"), ("b", "stale", "05", "05"), ("c", "inserted", None, "01")}
    assert merge(late, 1) == report
    after = {"a": (3.0, "2015-01-07"), "b": (1.0, "2015-01-05"), "c": (4.0, "2015-01-01"), "x": (1.0, "2015-01-01")}
    assert table() == after
    assert merge(late, 1) == report and table() == after  # replayed after a failure
    assert {r[1] for r in merge(late, 2)} == {"stale"} and table() == after  # delivered again
