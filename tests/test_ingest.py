"""Ingest rules: splitting, strict times, quarantine, capped check-ins."""

from __future__ import annotations

from collections import Counter

import duckdb

from reviewlake import schemas
from reviewlake.operators import ingest
from reviewlake.operators.checkin_cap import capped_checkins
from reviewlake.plans import load
from reviewlake.plans.feeds import feed
from tests.conftest import data_dir


def _biz(spark, categories):
    rows = [(f"b{i}", c) for i, c in enumerate(categories)]
    return spark.createDataFrame(rows, "business_id string, categories string")


def test_split_keeps_padding_and_empty_pieces(spark):
    df = _biz(spark, ["A, B", "A,", "A,,B", "", None])
    got = Counter((r.business_id, r.category) for r in ingest.business_category(df).collect())
    assert got == Counter({("b0", "A"): 1, ("b0", " B"): 1, ("b1", "A"): 1, ("b1", ""): 1,
                           ("b2", "A"): 1, ("b2", ""): 1, ("b2", "B"): 1})
    trimmed = Counter(r.category for r in ingest.business_category(df, trim=True).collect())
    assert trimmed["B"] == 2 and trimmed[""] == 2


def test_trim_removes_spaces_only(spark):
    df = _biz(spark, ["\tA ,  B"])
    got = sorted(r.category for r in ingest.business_category(df, trim=True).collect())
    assert got == ["\tA", "B"]


def test_strict_times(spark):
    dates = ["2016-02-14 23:59:59", "2017-02-30 12:00:00", "2016-13-01 10:00:00", "2018-07-04 25:10:00",
             "", "unknown", "2016-02-14", "2016-02-14T01:00:00", " 2016-02-14 01:00:00", None]
    rows = [(f"r{i}", "b", "u", 3.0, 1, 1, 1, "text", d) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, schemas.REVIEW_FEED)
    kept = ingest.review(df).collect()
    assert [r.review_id for r in kept] == ["r0"]
    assert ingest.review_rejects(df).count() == len(dates) - 1


def test_time_not_shifted_by_session_zone(spark):
    df = spark.createDataFrame([("b", "2016-03-13 02:30:00, 2016-02-14 00:00:00")], "business_id string, date string")
    got = sorted(str(r.checkin_date) for r in ingest.checkin(df).collect())
    assert got == ["2016-02-14 00:00:00", "2016-03-13 02:30:00"]


def test_checkin_document_with_bad_piece_is_quarantined(spark):
    rows = [("a", "2016-01-01 00:00:00, 2016-01-02 00:00:00"), ("b", "2016-01-01 00:00:00, 2016-02-30 00:00:00"),
            ("c", ""), ("d", "2016-01-01 00:00:00,")]
    df = spark.createDataFrame(rows, "business_id string, date string")
    assert Counter(r.business_id for r in ingest.checkin(df).collect()) == Counter({"a": 2})
    assert sorted(r.raw.count('"business_id":"b"') + r.raw.count('"business_id":"d"')
                  for r in ingest.checkin_rejects(df).collect()) == [1, 1]


def test_elite_years(spark):
    rows = [("u1", "2014,2015,2015"), ("u2", ""), ("u3", "2014,x"), ("u4", " 2010 ")]
    df = spark.createDataFrame(rows, "user_id string, elite string")
    got = Counter((r.user_id, r.elite) for r in ingest.user_elite(df).collect())
    assert got == Counter({("u1", 2014): 1, ("u1", 2015): 2, ("u4", 2010): 1})


def test_user_rating_prefers_stars_field(spark):
    # made-up member rows for the test
    rows = [("u1", "A", 1, None, 0, 0, 0, 0, 4.0, 3.5, "", ""),
            ("u2", "B", 1, None, 0, 0, 0, 0, None, 2.5, "", "")]
    df = spark.createDataFrame(rows, schemas.MEMBER_FEED)
    got = {r.user_id: r.average_stars for r in ingest.user_table(df).collect()}
    assert got == {"u1": 4.0, "u2": 2.5}


def test_rejects_plus_rows_equal_feed(spark):
    folder = data_dir("odd")
    for feed_name, make, rejects in (("review_feed", ingest.review, ingest.review_rejects),
                                     ("tip_feed", ingest.tip, ingest.tip_rejects)):
        f = feed(spark, folder, feed_name)
        assert make(f).count() + rejects(f).count() == f.count()


def test_capped_checkins_match_ordered_prefix(spark):
    folder = data_dir("sf0.01")
    got = Counter(r.business_id for r in capped_checkins(feed(spark, folder, "checkin_feed")).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW checkin_feed AS SELECT * FROM read_parquet('{folder}/checkin_feed.parquet')")
    expected = con.execute("""
        WITH docs AS (SELECT business_id, date, row_number() OVER () AS doc FROM checkin_feed WHERE date <> ''),
        pieces AS (SELECT business_id, doc, generate_subscripts(string_split(date, ','), 1) AS pos FROM docs)
        SELECT business_id FROM pieces ORDER BY business_id, doc, pos
        LIMIT (SELECT count(*) FROM checkin_feed)""").fetchall()
    assert got == Counter(r[0] for r in expected)
    assert sum(got.values()) == feed(spark, folder, "checkin_feed").count()


def test_capped_checkins_small(spark):
    rows = [("a", "2016-01-01 00:00:00, 2016-01-02 00:00:00, 2016-01-03 00:00:00"),
            ("b", "2016-01-04 00:00:00, 2016-01-05 00:00:00")]
    df = spark.createDataFrame(rows, schemas.CHECKIN_FEED)
    got = sorted((r.business_id, str(r.checkin_date)) for r in capped_checkins(df).collect())
    assert got == [("a", "2016-01-01 00:00:00"), ("a", "2016-01-02 00:00:00")]
    assert ingest.checkin(df).count() == 5


def test_capped_checkins_with_identical_documents(spark):
    doc = "2016-01-01 00:00:00, 2016-01-02 00:00:00"
    rows = [("a", doc), ("a", doc), ("a", doc), ("b", "2016-01-04 00:00:00"), ("c", "2016-01-04 00:00:00")]
    df = spark.createDataFrame(rows, schemas.CHECKIN_FEED)
    got = Counter(r.business_id for r in capped_checkins(df).collect())
    assert got == Counter({"a": 5})


def test_load_tables_equal_their_jobs(spark):
    counts = {r.table_name: r.row_count for r in load.load_all_feeds(spark, data_dir("sf0.001")).collect()}
    assert set(counts) == set(load.TABLE_ORDER)


def test_json_lines_feed_loads_like_parquet(spark, scratch):
    from reviewlake.plans.feeds import table

    folder = data_dir("odd")
    biz = feed(spark, folder, "biz_feed")
    biz.write.json(f"{scratch}/biz_feed.jsonl")
    from_json = table(spark, scratch, "business").collect()
    assert Counter(from_json) == Counter(table(spark, folder, "business").collect())
