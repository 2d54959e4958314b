"""Lazy typed tables straight from a feed folder, for queries that do not
need the tables stored first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.operators import ingest
from reviewlake.sources.feeds import feed_path, read_feed


# Which feed each table comes from, and the operator that makes it.
TABLE_SOURCES = {
    "business": ("biz_feed", ingest.business),
    "business_category": ("biz_feed", ingest.business_category),
    "user_table": ("member_feed", ingest.user_table),
    "user_elite": ("member_feed", ingest.user_elite),
    "user_friend": ("member_feed", ingest.user_friend),
    "tip": ("tip_feed", ingest.tip),
    "checkin": ("checkin_feed", ingest.checkin),
    "review": ("review_feed", ingest.review),
}


def feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One feed of ``feed_dir`` read with its schema (Parquet or JSON lines)."""
    return read_feed(spark, feed_path(feed_dir, name, spark), schemas.FEEDS[name])


def tables(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The eight typed tables as plans over the feeds (nothing is written)."""
    feeds = {name: feed(spark, feed_dir, name) for name in schemas.FEEDS}
    return ingest.all_tables(feeds)


def table(spark: SparkSession, feed_dir: str, name: str, **options) -> DataFrame:
    """One typed table as a plan over its feed."""
    source, fn = TABLE_SOURCES[name]
    return fn(feed(spark, feed_dir, source), **options)
