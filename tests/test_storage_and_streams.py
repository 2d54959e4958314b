"""Committed tables, resumable load, idempotent merges and restartable streams."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas, storage
from reviewlake.operators import ingest
from reviewlake.operators.upsert import VersionedStore
from reviewlake.plans import load
from reviewlake.plans.feeds import feed, table
from reviewlake.plans.warehouse import Warehouse
from reviewlake.sources.jsonl import scan_jsonl, write_jsonl
from reviewlake.sources.tables import append_table, materialize_if_absent
from reviewlake.streaming import feeds as streams
from tests.conftest import data_dir


class Stop(Exception):
    pass


def test_resume_after_stop_equals_one_run(spark, scratch):
    folder = data_dir("sf0.001")
    whole = {r.table_name: r.row_count
             for r in load.run_load(spark, folder, Warehouse(spark, f"{scratch}/whole")).collect()}
    wh = Warehouse(spark, f"{scratch}/stopped")
    steps = []

    def stop_after_user_table(name):
        steps.append(name)
        if name == "tables/user_table":
            raise Stop(name)

    with pytest.raises((Stop, load.LoadFailed)):
        load.run_load(spark, folder, wh, on_step=stop_after_user_table)
    assert not wh.exists("tables/user_elite") and not wh.exists("tables/user_friend")
    # a stop inside a write leaves a staged, uncommitted folder behind
    table(spark, folder, "user_elite").write.parquet(storage.staging_path(wh.path("tables/user_elite")))
    resumed_steps = []
    first = {r.table_name: r.row_count
             for r in load.run_load(spark, folder, wh, on_step=resumed_steps.append).collect()}
    assert first == whole
    assert not set(resumed_steps) & set(steps)
    assert {"tables/user_elite", "tables/user_friend"} <= set(resumed_steps)
    again = []
    assert {r.table_name: r.row_count for r in load.run_load(spark, folder, wh, on_step=again.append).collect()} == whole
    assert again == []
    docs = load.read_collections(wh).groupBy("collection").count().collect()
    whole_docs = load.read_collections(Warehouse(spark, f"{scratch}/whole")).groupBy("collection").count().collect()
    assert sorted(docs) == sorted(whole_docs)


def test_write_table_refuses_to_overwrite(spark, scratch):
    df = spark.range(3)
    storage.write_table(df, f"{scratch}/t")
    with pytest.raises(FileExistsError):
        storage.write_table(df, f"{scratch}/t")


def test_append_doubles_and_keeps_schema(spark, scratch):
    tips = ingest.tip(feed(spark, data_dir("sf0.001"), "tip_feed"))
    n = tips.count()
    path = f"{scratch}/tip"
    assert append_table(tips, path, schemas.TIP).count() == n
    again = append_table(tips, path, schemas.TIP)
    assert again.count() == 2 * n and again.schema == schemas.TIP


def test_materialize_if_absent_does_not_recompute(spark, scratch):
    path = f"{scratch}/m"
    first = materialize_if_absent(spark, path, lambda: spark.range(5))
    assert first.count() == 5
    second = materialize_if_absent(spark, path, lambda: spark.range(50))
    assert second.count() == 5


def test_jsonl_round_trip_and_failfast(spark, scratch):
    review = table(spark, data_dir("odd"), "review")
    write_jsonl(review, f"{scratch}/review")
    back = scan_jsonl(spark, f"{scratch}/review", schemas.REVIEW)
    assert Counter(back.collect()) == Counter(review.collect())
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.json", "w") as out:
        out.write('{"review_id": "a"}\nnot json\n')
    with pytest.raises(Exception):
        scan_jsonl(spark, bad, schemas.REVIEW).collect()


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    accepted = ingest.review(feed(spark, data_dir("odd"), "review_feed"))
    one = VersionedStore(spark, f"{scratch}/one", schemas.REVIEW, "review_id", "review_date")
    one.merge(accepted, 1)
    assert not one.merge(accepted, 1)
    halves = accepted.withColumn("_h", F.abs(F.xxhash64("review_id", "review_date")) % 2)
    two = VersionedStore(spark, f"{scratch}/two", schemas.REVIEW, "review_id", "review_date")
    two.merge(halves.where("_h = 1").drop("_h"), 1)
    two.merge(halves.where("_h = 0").drop("_h"), 2)
    two.merge(accepted, 3)
    a, b = one.read(), two.read()
    assert a.count() == accepted.select("review_id").distinct().count()
    assert Counter(a.collect()) == Counter(b.collect())


def _split_feed(spark, feed_df, folder, parts):
    for i in range(parts):
        (feed_df.where((F.abs(F.xxhash64(*feed_df.columns)) % parts) == i)
         .coalesce(1).write.parquet(f"{folder}/part{i}"))
        # move the single data file up so the stream sees one file per part
        data = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/part{i}/{data}", f"{folder}/{i:03d}.parquet")


def test_review_stream_in_batches_with_restart(spark, scratch):
    source = f"{scratch}/feed"
    os.makedirs(source)
    review_feed = feed(spark, data_dir("odd"), "review_feed")
    _split_feed(spark, review_feed, source, 4)
    args = (f"{scratch}/review", f"{scratch}/q", f"{scratch}/ck")
    store = streams.review_upsert_stream(spark, source, *args, files_per_batch=1)
    first = Counter(store.read().collect())
    store = streams.review_upsert_stream(spark, source, *args, files_per_batch=1)
    assert Counter(store.read().collect()) == first
    batch = VersionedStore(spark, f"{scratch}/batch", schemas.REVIEW, "review_id", "review_date")
    batch.merge(ingest.review(review_feed), 0)
    assert Counter(r.review_id for r in store.read().collect()) == Counter(
        r.review_id for r in batch.read().collect())
    quarantined = streams.read_batches(spark, f"{scratch}/q", schemas.REJECTS).count()
    assert quarantined == ingest.review_rejects(review_feed).count()


def test_checkin_stream_in_batches_with_restart(spark, scratch):
    source = f"{scratch}/feed"
    os.makedirs(source)
    checkin_feed = feed(spark, data_dir("odd"), "checkin_feed")
    _split_feed(spark, checkin_feed, source, 3)
    args = (f"{scratch}/checkin", f"{scratch}/q", f"{scratch}/ck")
    streams.checkin_stream(spark, source, *args, files_per_batch=1)
    streams.checkin_stream(spark, source, *args, files_per_batch=1)
    got = Counter(streams.read_batches(spark, f"{scratch}/checkin", schemas.CHECKIN).collect())
    assert got == Counter(ingest.checkin(checkin_feed).collect())


def test_compaction_keeps_the_table(spark, scratch):
    accepted = ingest.review(feed(spark, data_dir("odd"), "review_feed"))
    parts = accepted.withColumn("_p", F.abs(F.xxhash64("review_id", "review_date")) % 3)
    store = VersionedStore(spark, f"{scratch}/s", schemas.REVIEW, "review_id", "review_date")
    store.merge(parts.where("_p = 0").drop("_p"), 0)
    store.merge(parts.where("_p = 1").drop("_p"), 1)
    before = Counter(store.read().collect())
    store.compact(1)
    assert store.latest_snapshot() == 1
    assert Counter(store.read().collect()) == before
    store.merge(parts.where("_p = 2").drop("_p"), 2)
    full = VersionedStore(spark, f"{scratch}/f", schemas.REVIEW, "review_id", "review_date")
    full.merge(accepted, 0)
    assert Counter(store.read().collect()) == Counter(full.read().collect())


def test_stream_with_snapshots_every_batch(spark, scratch):
    source = f"{scratch}/feed"
    os.makedirs(source)
    review_feed = feed(spark, data_dir("sf0.001"), "review_feed")
    _split_feed(spark, review_feed, source, 3)
    store = streams.review_upsert_stream(spark, source, f"{scratch}/r", f"{scratch}/q", f"{scratch}/ck",
                                         files_per_batch=1, compact_every=1)
    assert store.latest_snapshot() == 2
    full = VersionedStore(spark, f"{scratch}/f", schemas.REVIEW, "review_id", "review_date")
    full.merge(ingest.review(review_feed), 0)
    assert Counter(r.review_id for r in store.read().collect()) == Counter(
        r.review_id for r in full.read().collect())


def test_holiday_count_stream_in_batches_with_restart(spark, scratch):
    from reviewlake.operators import analytics

    source = f"{scratch}/feed"
    os.makedirs(source)
    checkin_feed = feed(spark, data_dir("sf0.01"), "checkin_feed")
    _split_feed(spark, checkin_feed, source, 4)
    args = (f"{scratch}/counts", f"{scratch}/q", f"{scratch}/ck")
    streams.holiday_counts_stream(spark, source, *args, files_per_batch=1)
    store = streams.holiday_counts_stream(spark, source, *args, files_per_batch=1)
    got = Counter(tuple(r) for r in store.read().collect())
    labelled = (ingest.checkin(checkin_feed)
                .select("business_id", analytics.holiday_label(F.col("checkin_date")).alias("holiday"))
                .where("holiday IS NOT NULL").groupBy("business_id", "holiday").count())
    assert got == Counter(tuple(r) for r in labelled.collect())
    assert streams.read_batches(spark, f"{scratch}/q", schemas.REJECTS).count() == \
        ingest.checkin_rejects(checkin_feed).count()


def test_checkin_stream_from_json_lines(spark, scratch):
    checkin_feed = feed(spark, data_dir("sf0.001"), "checkin_feed")
    checkin_feed.repartition(3).write.json(f"{scratch}/feed.jsonl")
    streams.checkin_stream(spark, f"{scratch}/feed.jsonl", f"{scratch}/checkin", f"{scratch}/q",
                           f"{scratch}/ck", files_per_batch=1)
    got = Counter(streams.read_batches(spark, f"{scratch}/checkin", schemas.CHECKIN).collect())
    assert got == Counter(ingest.checkin(checkin_feed).collect())


def test_append_casts_to_the_table_layout(spark, scratch):
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("a int, b string")
    reordered = spark.createDataFrame([("x", 1)], "b string, a long")
    back = append_table(reordered, f"{scratch}/t", schema)
    assert back.schema == schema and back.collect()[0].asDict() == {"a": 1, "b": "x"}


def test_load_registers_tables_by_name(spark, scratch):
    import uuid
    prefix = f"load_{uuid.uuid4().hex[:8]}_"
    counts = {r.table_name: r.row_count for r in load.run_load(
        spark, data_dir("sf0.001"), Warehouse(spark, f"{scratch}/wh"), catalog_prefix=prefix).collect()}
    assert spark.table(f"{prefix}review").count() == counts["review"]
    assert spark.sql(f"SELECT count(*) AS n FROM {prefix}checkin").first().n == counts["checkin"]


def test_bucketed_load_joins_without_shuffle(spark, scratch):
    import uuid
    from reviewlake.operators import documents

    prefix = f"bk_{uuid.uuid4().hex[:8]}_"
    folder = data_dir("sf0.001")
    plain = {r.table_name: r.row_count for r in load.run_load(
        spark, folder, Warehouse(spark, f"{scratch}/plain")).collect()}
    bucketed = {r.table_name: r.row_count for r in load.run_load(
        spark, folder, Warehouse(spark, f"{scratch}/bk"), catalog_prefix=prefix, buckets=4).collect()}
    assert bucketed == plain
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tables = load.stored_tables(Warehouse(spark, f"{scratch}/bk"), prefix)
        docs = documents.business_documents(tables["business"], tables["business_category"])
        plan = docs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan
    assert docs.count() == plain["business"]


def test_commit_never_nests_into_an_existing_folder(spark, scratch):
    os.makedirs(f"{scratch}/t")
    staged = storage.staging_path(f"{scratch}/t")
    spark.range(2).write.parquet(staged)
    with pytest.raises(FileExistsError):
        storage.commit_staged(spark, staged, f"{scratch}/t")
    assert os.listdir(f"{scratch}/t") == []


def test_compressed_jsonl_round_trip(spark, scratch):
    review = table(spark, data_dir("sf0.001"), "review")
    write_jsonl(review, f"{scratch}/review", compression="gzip")
    assert any(name.endswith(".gz") for name in os.listdir(f"{scratch}/review"))
    back = scan_jsonl(spark, f"{scratch}/review", schemas.REVIEW)
    assert Counter(back.collect()) == Counter(review.collect())


def test_review_stream_picks_up_files_that_arrive_later(spark, scratch):
    import shutil

    parts = f"{scratch}/parts"
    os.makedirs(parts)
    review_feed = feed(spark, data_dir("odd"), "review_feed")
    _split_feed(spark, review_feed, parts, 4)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    args = (f"{scratch}/review", f"{scratch}/q", f"{scratch}/ck")
    names = sorted(n for n in os.listdir(parts) if n.endswith(".parquet"))
    for name in names[:2]:
        shutil.copy(f"{parts}/{name}", f"{source}/{name}")
    first = streams.review_upsert_stream(spark, source, *args, compact_every=2).read().count()
    for name in names[2:]:
        shutil.copy(f"{parts}/{name}", f"{source}/{name}")
    store = streams.review_upsert_stream(spark, source, *args, compact_every=2)
    full = VersionedStore(spark, f"{scratch}/full", schemas.REVIEW, "review_id", "review_date")
    full.merge(ingest.review(review_feed), 0)
    got = Counter(r.review_id for r in store.read().collect())
    assert got == Counter(r.review_id for r in full.read().collect())
    assert sum(got.values()) >= first
    dates = {r.review_id: r.review_date for r in store.read().collect()}
    assert dates == {r.review_id: r.review_date for r in full.read().collect()}
