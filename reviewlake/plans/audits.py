"""Audit jobs over the typed tables and the restaurant baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import mining, quality
from reviewlake.plans.feeds import table, tables


def _audit_tables(spark: SparkSession, feed_dir: str, trim_friends: bool = False) -> dict[str, DataFrame]:
    t = tables(spark, feed_dir)
    if trim_friends:
        t["user_friend"] = table(spark, feed_dir, "user_friend", trim=True)
    t["baskets"] = mining.restaurant_baskets(t["business"], t["business_category"])
    return t


def audit_primary_keys(spark: SparkSession, feed_dir: str, strict: bool = False) -> DataFrame:
    """Duplicated or NULL key values in the six keyed tables; with ``strict``, any fails the job."""
    return quality.audit_primary_keys(tables(spark, feed_dir), strict=strict)


def audit_foreign_keys(spark: SparkSession, feed_dir: str, strict: bool = False) -> DataFrame:
    """Orphan references of the eight relationships, friend ids untrimmed; with ``strict``, any fails the job."""
    return quality.audit_foreign_keys(_audit_tables(spark, feed_dir), strict=strict)


def audit_foreign_keys_trimmed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orphan references, with friend ids trimmed before matching."""
    return quality.audit_foreign_keys(_audit_tables(spark, feed_dir, trim_friends=True))


def _baskets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return mining.restaurant_baskets(table(spark, feed_dir, "business"),
                                     table(spark, feed_dir, "business_category"))


def validate_id_length(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Restaurant basket rows whose business id is not 22 characters."""
    return quality.validate_id_length(_baskets(spark, feed_dir))


def validate_city_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Restaurant basket rows whose city is not an allowed spelling."""
    return quality.validate_city_domain(_baskets(spark, feed_dir))


def audit_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Counts of offending values and rows for every key, reference and basket check."""
    t = _audit_tables(spark, feed_dir)
    return quality.audit_summary(quality.audit_primary_keys(t), quality.audit_foreign_keys(t),
                                 quality.validate_id_length(t["baskets"]),
                                 quality.validate_city_domain(t["baskets"]))
