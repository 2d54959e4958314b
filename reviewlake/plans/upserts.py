"""Keeping the review and check-in tables current: batch merge and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import ingest
from reviewlake.operators.checkin_cap import capped_checkins
from reviewlake.operators.upsert import VersionedStore
from reviewlake.plans.feeds import feed
from reviewlake.plans.warehouse import Warehouse
from reviewlake.sources.feeds import feed_path
from reviewlake.streaming import feeds as streams


def review_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the accepted review rows into an empty keyed review table."""
    wh = Warehouse.fresh(spark, "upsert")
    source = feed(spark, feed_dir, "review_feed")
    wh.write("quarantine/review_feed", ingest.review_rejects(source))
    store = VersionedStore(spark, wh.path("review"), schemas.REVIEW, "review_id", "review_date")
    store.merge(ingest.review(source), 0)
    return store.read()


def merge_review_delivery(spark: SparkSession, delivery: DataFrame, root: str, number: int) -> DataFrame:
    """Merge one delivery of review-feed rows into the review table stored at ``root``.

    ``number`` counts the deliveries; a repeated number is not merged twice.
    Rows with an invalid time go to the quarantine.  Returns one row per
    delivered ``review_id``: whether it was inserted, updated or stale, and its
    date before and after.
    """
    wh = Warehouse(spark, root)
    quarantine = f"quarantine/delivery={number}"
    if not wh.exists(quarantine):
        wh.write(quarantine, ingest.review_rejects(delivery))
    store = VersionedStore(spark, wh.path("review"), schemas.REVIEW, "review_id", "review_date")
    return store.merge_reported(ingest.review(delivery), number).select(
        "review_id", "action", F.col("old").alias("old_date"), F.col("new").alias("new_date"))


def review_stream_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the review feed into the keyed review table until caught up."""
    wh = Warehouse.fresh(spark, "review-stream")
    store = streams.review_upsert_stream(
        spark, feed_path(feed_dir, "review_feed", spark), wh.path("review"),
        wh.path("quarantine"), wh.path("_checkpoint"))
    return store.read()


def checkin_stream_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the check-in feed into the check-in table until caught up."""
    wh = Warehouse.fresh(spark, "checkin-stream")
    streams.checkin_stream(spark, feed_path(feed_dir, "checkin_feed", spark), wh.path("checkin"),
                           wh.path("quarantine"), wh.path("_checkpoint"))
    return streams.read_batches(spark, wh.path("checkin"), schemas.CHECKIN)


def ingest_checkin_capped(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first N check-ins in business order, N the number of feed documents."""
    return capped_checkins(feed(spark, feed_dir, "checkin_feed"))


def holiday_checkins_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Holiday check-ins per business, counted by a stateful stream over the check-in feed.

    After the feed has been consumed the result equals the batch query
    holiday_checkins: name, state, count and holiday label, most first.
    """
    wh = Warehouse.fresh(spark, "holiday-stream")
    store = streams.holiday_counts_stream(spark, feed_path(feed_dir, "checkin_feed", spark), wh.path("counts"),
                                          wh.path("quarantine"), wh.path("_checkpoint"))
    business = ingest.business(feed(spark, feed_dir, "biz_feed")).select("business_id", "name", "state")
    return (store.read().join(business, "business_id")
            .select("name", "state", "checkins", "holiday")
            .orderBy(F.col("checkins").desc()))
