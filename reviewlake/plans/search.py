"""A word index over reviews, and ranked search in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.plans.warehouse import Warehouse

# How fast repeated words stop adding to a score, and how much long reviews lose (BM25).
SATURATION, LENGTH_SHARE = 1.2, 0.75
REVIEWS_PER_FILE = 20_000  # few enough to sort their words in memory, and to store an id as a short number


def words(text: Column) -> Column:
    """The longest runs of letters of any script, in lower case and in order."""
    return F.array_remove(F.transform(F.split(text, r"\P{L}+"), F.lower), "")


def build_index(review: DataFrame, wh: Warehouse) -> None:
    """Store the word index of ``review`` in ``wh``.

    A review is indexed once, by its newest row with a text.  ``search/words``
    has a row per word and review.  Each file holds all words of its own reviews
    in order, so that a search reads little more than the words it needs, and
    only the reviews move when the index is built, not their words.
    ``search/totals`` holds the number of reviews and their mean length.
    """
    texts = review.where("review_text IS NOT NULL")
    newest = (texts.repartition(max(1, -(-texts.count() // REVIEWS_PER_FILE)), "review_id").groupBy("review_id")
              .agg(F.max(F.struct("review_date", "review_text", "business_id")).alias("r"))
              .select("review_id", "r.business_id", words(F.col("r.review_text")).alias("words")))
    counted = (newest.select("review_id", "business_id", F.size("words").alias("length"), F.explode_outer("words").alias("word"))
               .groupBy("review_id", "business_id", "length", "word").agg(F.count(F.lit(1)).alias("times")))
    wh.write("search/words", counted.sortWithinPartitions("word", "review_id"))
    once = wh.read("search/words").groupBy("review_id").agg(F.max("length").alias("length"))
    wh.write("search/totals", once.agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("mean_length")))


def search(wh: Warehouse, queries: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` relevant reviews for each of ``queries``, from the stored index.

    Rare words count more than frequent ones, and a word counts more in a short
    review.  Reviews with any of a query's words take part.  Equal scores, to
    six decimals, are in order of ``review_id``.
    """
    spark = wh.spark
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word")))
    wanted = sorted({r["word"] for r in asked.collect()})  # the words of the queries given
    hits = wh.read("search/words").where(F.col("word").isin(wanted))
    found_in = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    total = wh.read("search/totals").first()
    rarity = F.log(1 + (total["reviews"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = F.col("length") / F.lit(total["mean_length"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("times") / (
        F.col("times") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * length)
    scored = (hits.join(F.broadcast(asked.join(found_in, "word")), "word")  # a row per word of a query
              .groupBy("query", "review_id", "business_id").agg(F.sum(weight).alias("score")))
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "review_id")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "query", "position", "review_id", "business_id", "score")
