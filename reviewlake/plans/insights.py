"""Scorecards, rankings, predictions and the friendship network as jobs over a feed folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import competitors, network, scorecards
from reviewlake.plans import prediction, search
from reviewlake.plans.feeds import table
from reviewlake.plans.warehouse import Warehouse

TRAINED_UNTIL = dt.datetime(2018, 1, 1)
QUERIES = ("pizza", "great coffee", "friendly staff", "crème brûlée")


def business_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Actual reviews, rating, tips and check-ins per business, beside what it declares."""
    return scorecards.business_scorecard(*(table(spark, feed_dir, t) for t in ("business", "review", "tip", "checkin")))


def best_businesses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten best-rated businesses per city and category."""
    return scorecards.best_businesses(
        table(spark, feed_dir, "business"), table(spark, feed_dir, "business_category", trim=True),
        table(spark, feed_dir, "review"))


def nearest_competitors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten nearest businesses that share a category, for each business."""
    return competitors.nearest_competitors(
        table(spark, feed_dir, "business"), table(spark, feed_dir, "business_category", trim=True))


def rating_words(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many reviews use each word, and how they rate."""
    return scorecards.rating_words(table(spark, feed_dir, "review"))


def predict_stars(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ratings predicted by a model of those before 2018, later ones held out."""
    return prediction.predict_stars(table(spark, feed_dir, "review"), Warehouse.fresh(spark, "predict-stars"), TRAINED_UNTIL)


def user_influence(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each user's influence in the friendship network."""
    return network.user_influence(table(spark, feed_dir, "user_table"), table(spark, feed_dir, "user_friend", trim=True))


def friend_recommendations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Up to ten businesses per user that friends liked."""
    return network.friend_recommendations(
        table(spark, feed_dir, "user_table"), table(spark, feed_dir, "user_friend", trim=True),
        table(spark, feed_dir, "business"), table(spark, feed_dir, "review"))


def rating_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviews and mean rating of each business as they stood month by month."""
    return scorecards.rating_history(table(spark, feed_dir, "business"), table(spark, feed_dir, "review"))


def coordinated_reviewers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pairs of users who repeatedly review the same businesses within a month."""
    return network.coordinated_reviewers(table(spark, feed_dir, "review"))


def search_reviews(spark: SparkSession, feed_dir: str, queries: Sequence[str] = QUERIES) -> DataFrame:
    """Index the words of all reviews and answer ``queries`` from the index."""
    wh = Warehouse.fresh(spark, "search")
    search.build_index(table(spark, feed_dir, "review"), wh)
    return search.search(wh, queries)
