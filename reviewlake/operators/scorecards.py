"""What businesses and words are worth by the ratings actually given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIVITY = {"actual_reviews": "bigint", "reviewers": "bigint", "tips": "bigint", "checkins": "bigint"}


def actual_ratings(review: DataFrame) -> DataFrame:
    """``actual_reviews`` and ``actual_stars`` per business, with its last review date.

    A review counts once, however often it was delivered, with the stars of its
    newest row that has any (equal dates: the highest).  Reviews are reduced
    first, so that a business with very many is spread over the cluster.
    """
    rated = F.when(F.col("stars").isNotNull(), F.struct("review_date", "stars"))
    once = (review.where("business_id IS NOT NULL").groupBy("business_id", "review_id")
            .agg(F.max(rated).alias("newest"), F.max("review_date").alias("last")))
    return once.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("actual_reviews"), F.avg("newest.stars").alias("actual_stars"),
        F.max("last").alias("last_review"))


def business_scorecard(business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """One row per business: what it declares beside what the other tables hold.

    Each table is reduced to a row per business before the joins, so that they
    don't multiply each other.
    """
    reviewers = (review.select("business_id", "user_id").where("user_id IS NOT NULL").distinct()
                 .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers")))
    tips = tip.distinct().groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"), F.max("tip_date").alias("last_tip"))
    checkins = checkin.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.max("checkin_date").alias("last_checkin"))
    out = business.select("business_id", "name", "city", F.col("review_count").alias("declared_reviews"),
                          F.col("stars").alias("declared_stars"))
    for part in (actual_ratings(review), reviewers, tips, checkins):
        out = out.join(part, "business_id", "left")
    return out.fillna(0, list(ACTIVITY)).select(
        "business_id", "name", "city", "declared_reviews", "actual_reviews", "declared_stars", "actual_stars",
        "reviewers", "tips", "checkins", F.greatest("last_review", "last_tip", "last_checkin").alias("last_activity"))


def best_businesses(business: DataFrame, categories: DataFrame, review: DataFrame,
                    most: int = 10, least_reviews: int = 5) -> DataFrame:
    """The ``most`` best-rated businesses of every city and category.

    ``categories`` are trimmed; empty ones are left out and repeats count once.
    Only businesses with ``least_reviews`` actual reviews take part.  Ties go to
    more reviews, then to the smaller id.
    """
    rated = actual_ratings(review).where((F.col("actual_reviews") >= least_reviews) & F.col("actual_stars").isNotNull())
    rows = (business.select("business_id", "name", F.trim("city").alias("city")).join(rated, "business_id")
            .join(categories.where("category <> ''").distinct(), "business_id"))
    order = Window.partitionBy("city", "category").orderBy(
        F.col("actual_stars").desc(), F.col("actual_reviews").desc(), "business_id")
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "city", "category", "position", "business_id", "name", "actual_stars", "actual_reviews")


def rating_words(review: DataFrame) -> DataFrame:
    """For every word, the reviews that use it and their mean stars.

    A word is a longest run of letters of any script, in lower case.  A review
    counts once for each of its words; exact replays of a row count once.
    """
    rows = review.where("stars IS NOT NULL AND review_text IS NOT NULL").distinct()
    words = F.array_distinct(F.transform(F.split("review_text", r"\P{L}+"), F.lower))
    return (rows.select("stars", F.explode(words).alias("word")).where("word <> ''").groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def rating_history(business: DataFrame, review: DataFrame) -> DataFrame:
    """``reviews`` and ``avg_stars`` of each business as they stood at the end of each month.

    One row per month in which the business has a review row.  A review counts
    from its first row on, with the rating that was its newest at that time, so
    later versions change no earlier month.

    Each review is turned into its changes per month first.  Only the monthly
    sums of a business are then added up in order.
    """
    rows = (review.select("business_id", "review_id", "review_date", "stars")
            .join(business.select("business_id").distinct(), "business_id", "left_semi")
            .repartition("business_id", "review_id"))  # serves the next two steps
    rated = F.when(F.col("stars").isNotNull(), F.struct("review_date", "stars"))
    monthly = rows.groupBy("business_id", "review_id", F.trunc(F.col("review_date").cast("date"), "month").alias("month")).agg(
        F.max(rated).alias("newest"))
    versions = Window.partitionBy("business_id", "review_id").orderBy("month")
    changes = monthly.select(
        "business_id", "month", "newest", F.row_number().over(versions).alias("version"),
        F.last("newest", ignorenulls=True).over(versions.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    now, before = F.col("newest.stars"), F.col("before.stars")
    summed = changes.groupBy("business_id", "month").agg(
        F.count_if(F.col("version") == 1).alias("reviews"),
        F.count_if(now.isNotNull() & before.isNull()).alias("rated"),
        F.sum(F.when(now.isNotNull(), now - F.coalesce(before, F.lit(0.0)))).alias("stars"))
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("rated").over(so_far)
    return summed.select("business_id", "month", F.sum("reviews").over(so_far).alias("reviews"),
                         F.when(total > 0, F.sum("stars").over(so_far) / total).alias("avg_stars"))
