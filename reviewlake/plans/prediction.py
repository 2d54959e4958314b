"""Predict how a user will rate a business from past ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.plans.warehouse import Warehouse

HELD_BACK = 5.0  # ratings at the mean that every user and business starts with
ROUNDS = 3


def ratings(review: DataFrame) -> DataFrame:
    """The distinct complete ratings of a review table."""
    return review.select("user_id", "business_id", "stars", "review_date").dropna().distinct()


def _offsets(rated: DataFrame, by: str, left: Column) -> DataFrame:
    """How far the ratings of each ``by`` are from what else explains them, drawn towards 0."""
    return rated.groupBy(by).agg((F.sum(left) / (F.count(F.lit(1)) + HELD_BACK)).alias(f"{by}_offset"))


def train(past: DataFrame, wh: Warehouse) -> None:
    """Learn the mean rating and each user's and business's offset from it.

    The two kinds of offset explain the same ratings, so they are learned in
    turns.  Few ratings move an offset little.  The tables ``model/mean``,
    ``model/user_id`` and ``model/business_id`` are written to ``wh``.
    """
    mean = wh.put("model/mean", past.agg(F.avg("stars").alias("mean"))).first()["mean"]
    left = F.col("stars") - F.lit(mean)
    users = None
    for number in range(ROUNDS):
        last = number == ROUNDS - 1
        rated = past if users is None else past.join(users, "user_id")
        own = left if users is None else left - F.col("user_id_offset")
        businesses = wh.put("model/business_id" if last else f"rounds/business_id_{number}", _offsets(rated, "business_id", own))
        users = wh.put("model/user_id" if last else f"rounds/user_id_{number}", _offsets(
            past.join(businesses, "business_id"), "user_id", left - F.col("business_id_offset")))


def predict(pairs: DataFrame, wh: Warehouse) -> DataFrame:
    """``pairs`` (``user_id``, ``business_id``) with ``prediction``, from 1 to 5.

    Unknown users and businesses have no offset.  Without any training rating
    the prediction is 3.
    """
    mean = wh.read("model/mean").first()["mean"]
    offset = F.coalesce("user_id_offset", F.lit(0.0)) + F.coalesce("business_id_offset", F.lit(0.0))
    value = F.lit(3.0 if mean is None else mean) + offset
    return (pairs.join(wh.read("model/user_id"), "user_id", "left").join(wh.read("model/business_id"), "business_id", "left")
            .select(*pairs.columns, F.greatest(F.least(value, F.lit(5.0)), F.lit(1.0)).alias("prediction")))


def errors(predicted: DataFrame, wh: Warehouse) -> DataFrame:
    """Root mean square errors of the model and of the plain mean, for past and held-out ratings."""
    mean = wh.read("model/mean").first()["mean"]

    def root(value) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("stars") - value, 2)))

    return predicted.groupBy("held_out").agg(F.count(F.lit(1)).alias("ratings"), root(F.col("prediction")).alias("error"),
                                             root(F.lit(3.0 if mean is None else mean)).alias("error_of_mean"))


def predict_stars(review: DataFrame, wh: Warehouse, until: dt.datetime) -> DataFrame:
    """Train on the ratings before ``until`` and predict all ratings of ``review``.

    The model and the table ``errors`` are stored in ``wh``.
    """
    rated = ratings(review).withColumn("held_out", F.col("review_date") >= F.lit(until).cast("timestamp_ntz"))
    train(rated.where("NOT held_out"), wh)
    predicted = wh.put("predictions", predict(rated, wh))
    wh.write("errors", errors(predicted, wh))
    return predicted
