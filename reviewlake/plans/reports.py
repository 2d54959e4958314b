"""The analytical queries as jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import analytics, ingest
from reviewlake.plans.feeds import feed, table


def liked_businesses_by_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per city, businesses with a review mentioning 'love' or 'like'."""
    return analytics.liked_businesses_by_city(
        table(spark, feed_dir, "business"), table(spark, feed_dir, "review"))


def _holiday_candidate_checkins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check-ins of the documents that name a holiday day; the others are
    skipped before their lists are parsed."""
    documents = feed(spark, feed_dir, "checkin_feed").where(analytics.mentions_holiday(F.col("date")))
    return ingest.checkin(documents)


def holiday_checkins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check-ins per business on the three holidays, 2016 to 2018, most first."""
    return analytics.holiday_checkins(
        _holiday_candidate_checkins(spark, feed_dir), table(spark, feed_dir, "business"))


def category_rating_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean rating per category and state of businesses with over 500 reviews."""
    return analytics.category_rating_by_state(
        table(spark, feed_dir, "business"), table(spark, feed_dir, "business_category"))


def category_rating_by_state_trimmed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """As category_rating_by_state, with trimmed categories."""
    return analytics.category_rating_by_state(
        table(spark, feed_dir, "business"),
        table(spark, feed_dir, "business_category", trim=True))


def years_to_elite(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean years from sign-up to the first elite year."""
    return analytics.years_to_elite(
        table(spark, feed_dir, "user_table"), table(spark, feed_dir, "user_elite"))


def votes_by_stars(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Vote means and totals and review counts per rating."""
    return analytics.votes_by_stars(table(spark, feed_dir, "review"))


# -- the steps the reports are built from, each a query of its own ------------

def reviews_mentioning(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviews whose text contains 'love' or 'like'."""
    return analytics.reviews_mentioning(table(spark, feed_dir, "review"))


def liked_business_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Businesses with at least one review containing 'love' or 'like'."""
    return analytics.liked_business_ids(table(spark, feed_dir, "review"))


def liked_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every business with its city and a liked flag (NULL when not liked)."""
    return analytics.liked_flags(table(spark, feed_dir, "business"), table(spark, feed_dir, "review"))


def holiday_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check-ins on a counted holiday, labelled."""
    return analytics.holiday_rows(_holiday_candidate_checkins(spark, feed_dir))


def holiday_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check-ins per business and holiday."""
    return analytics.holiday_counts(_holiday_candidate_checkins(spark, feed_dir))


def popular_businesses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Businesses with more than 500 reviews."""
    return analytics.popular_businesses(table(spark, feed_dir, "business"))


def popular_category_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category, state and stars of each category row of a popular business."""
    return analytics.popular_category_rows(table(spark, feed_dir, "business"),
                                           table(spark, feed_dir, "business_category"))


def first_elite_years(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each elite user's first elite year."""
    return analytics.first_elite_years(table(spark, feed_dir, "user_elite"))


def daily_checkins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check-ins per business and calendar day."""
    return analytics.daily_checkins(table(spark, feed_dir, "checkin"))


def members_by_signup_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Users per sign-up year."""
    return analytics.members_by_signup_year(table(spark, feed_dir, "user_table"))


def votes_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviews, mean stars and vote totals per calendar month."""
    return analytics.votes_by_month(table(spark, feed_dir, "review"))
