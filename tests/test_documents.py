"""Documents: explicit-null JSON, null removal, export and collection load."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reviewlake.functions.documents import clean_document
from reviewlake.operators import documents
from reviewlake.plans import documents as doc_jobs
from reviewlake.plans.feeds import table
from tests.conftest import data_dir


def test_remove_nulls_fixture(spark):
    raw = '{"a":null,"b":[1,null],"c":[null],"d":[],"e":0,"f":"","g":{"x":null},"h":{"x":null,"y":1}}'
    schema = ("a string, b array<int>, c array<int>, d array<int>, e int, f string, "
              "g struct<x:int>, h struct<x:int,y:int>")
    df = spark.createDataFrame([(raw,)], "j string").select(F.from_json("j", schema).alias("r")).select("r.*")
    out = json.loads(df.select(clean_document(df).alias("doc")).first().doc)
    assert out == {"b": [1], "e": 0, "f": "", "h": {"y": 1}}


def test_remove_nulls_inside_lists_and_maps(spark):
    raw = '{"l":[{"x":null},{"x":2,"y":null}],"m":{"k":null,"j":[null]},"s":" ","z":false}'
    schema = "l array<struct<x:int,y:int>>, m map<string,array<int>>, s string, z boolean"
    df = spark.createDataFrame([(raw,)], "j string").select(F.from_json("j", schema).alias("r")).select("r.*")
    out = json.loads(df.select(clean_document(df).alias("doc")).first().doc)
    assert out == {"l": [{"x": 2}], "s": " ", "z": False}


def test_cleaning_twice_equals_once(spark):
    folder = data_dir("odd")
    docs = doc_jobs.user_documents(spark, folder)
    once = docs.select(clean_document(docs).alias("doc"))
    schema = docs.schema
    reparsed = once.select(F.from_json("doc", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"})
                           .alias("r")).select("r.*")
    twice = reparsed.select(clean_document(reparsed).alias("doc"))
    assert sorted(r.doc for r in once.collect()) == sorted(r.doc for r in twice.collect())


def test_review_documents_parse_back(spark):
    review = table(spark, data_dir("odd"), "review")
    docs = documents.flat_documents(review).collect()
    rows = review.collect()
    assert len(docs) == len(rows)
    parsed = [json.loads(d.doc) for d in docs]
    assert all(set(p) == set(review.columns) for p in parsed)
    texts = sorted((p["review_text"] is None, p["review_text"] or "") for p in parsed)
    assert texts == sorted((r.review_text is None, r.review_text or "") for r in rows)
    dates = {p["review_date"] for p in parsed}
    assert all(len(d) == 19 and d[10] == "T" for d in dates)


def test_user_documents_lists_do_not_multiply(spark):
    # made-up user, friends and years for the test
    users = spark.createDataFrame([("u1", "Ann")], "user_id string, name string")
    friends = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u1", "c")], "user_id string, friend string")
    elite = spark.createDataFrame([("u1", 2014), ("u1", 2015), ("u9", 2010)], "user_id string, elite int")
    row = documents.user_documents(users, friends, elite).first()
    assert sorted(row.friends) == ["a", "b", "c"] and sorted(row.elite) == [2014, 2015]


def test_business_without_categories_has_null_list(spark):
    biz = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    cats = spark.createDataFrame([("b1", "A"), ("b1", "")], "business_id string, category string")
    got = {r.business_id: r.categories for r in documents.business_documents(biz, cats).collect()}
    assert sorted(got["b1"]) == ["", "A"] and got["b2"] is None


def test_export_and_collections(spark):
    folder = data_dir("sf0.01")
    exported = doc_jobs.export_jsonl(spark, folder)
    counts = {r.collection: r["count"] for r in exported.groupBy("collection").count().collect()}
    assert counts["review"] == table(spark, folder, "review").count()
    assert counts["checkin"] == table(spark, folder, "checkin").count()
    nulls_written = exported.where(F.col("doc").contains(":null")).count()
    assert nulls_written > 0
    loaded = doc_jobs.load_collections(spark, folder)
    by_coll = {r.collection: r["count"] for r in loaded.groupBy("collection").count().collect()}
    assert by_coll["Review"] == counts["review"] and by_coll["Users"] == counts["user"]
    for r in loaded.collect():
        assert ":null" not in r.doc and "[]" not in r.doc and "{}" not in r.doc


def test_append_to_collection_through_a_data_source(spark, scratch):
    from reviewlake.sources.collections import append_to_collection

    docs = doc_jobs.user_documents(spark, data_dir("odd"))
    target = f"{scratch}/Users"
    append_to_collection(docs, "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}, target)
    append_to_collection(docs, "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}, target)
    lines = spark.read.text(target).collect()
    assert len(lines) == 2 * docs.count()
    for line in lines:
        assert ":null" not in line.value and "[]" not in line.value and "{}" not in line.value


def test_shred_then_nest_keeps_each_list(spark):
    from collections import Counter

    from reviewlake.plans.feeds import feed

    folder = data_dir("odd")
    biz = {r.business_id: r.categories for r in feed(spark, folder, "biz_feed").collect()}
    for doc in doc_jobs.business_documents(spark, folder).collect():
        text = biz[doc.business_id]
        expected = Counter(text.split(",")) if text else Counter()
        assert Counter(doc.categories or []) == expected
    members = {r.user_id: r for r in feed(spark, folder, "member_feed").collect()}
    for doc in doc_jobs.user_documents(spark, folder).collect():
        m = members[doc.user_id]
        assert Counter(doc.friends or []) == (Counter(m.friends.split(",")) if m.friends else Counter())
        years = Counter(int(y) for y in m.elite.split(",")) if m.elite else Counter()
        assert Counter(doc.elite or []) == years
