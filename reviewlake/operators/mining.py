"""Frequent category sets and association rules per city segment.

A basket is a restaurant business and its items are its trimmed categories.
A segment is a city substring with an absolute minimum support.  Itemsets are
mined with MLlib's FP-growth, which builds no candidate sets; rules are then
derived from the itemset counts with joins and decided on exact integers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.concurrent import run_all
from reviewlake.functions import trim_spaces

BASKET_TAG = "Restaurants"
BASKET_CITIES = ("Dallas", "Las Vegas", "Phoenix", "Denver")

# Segment name (a city substring) -> minimum number of baskets.
SEGMENT_SUPPORT = {"Dallas": 5, "Las": 40, "Phoenix": 40, "Denver": 5}

MIN_CONFIDENCE = (3, 5)   # confidence must exceed 3/5
MIN_LIFT = (1, 1)         # lift must exceed 1

ITEMSET_SCHEMA = "segment string, items array<string>, level int, support_count bigint"


def restaurant_baskets(business: DataFrame, business_category: DataFrame,
                       tag: str = BASKET_TAG, cities: Sequence[str] = BASKET_CITIES) -> DataFrame:
    """Distinct (business_id, category, city) of tagged businesses in the cities.

    A business qualifies when a trimmed category equals ``tag`` and its
    untrimmed city contains one of ``cities``.  Category and city come out
    trimmed; the tag stays an item.
    """
    in_city = None
    for c in cities:
        test = F.col("city").contains(c)
        in_city = test if in_city is None else (in_city | test)
    places = business.where(in_city).select("business_id", "city")
    return (tagged_category_rows(business_category, tag).join(places, "business_id")
            .select("business_id", trim_spaces(F.col("category")).alias("category"),
                    trim_spaces(F.col("city")).alias("city"))
            .distinct())


def tagged_category_rows(business_category: DataFrame, tag: str = BASKET_TAG) -> DataFrame:
    """All category rows of businesses that carry ``tag`` (trimmed, exact case).

    A left-semi join keeps each row once however often the tag is listed.
    """
    tagged = business_category.where(trim_spaces(F.col("category")) == tag).select("business_id")
    return business_category.join(tagged, "business_id", "left_semi")


def _segment_array(segments: Sequence[str]):
    return F.filter(F.array(*[F.lit(s) for s in segments]), lambda s: F.col("city").contains(s))


def segmented(baskets: DataFrame, segments: Sequence[str] = tuple(SEGMENT_SUPPORT)) -> DataFrame:
    """Basket rows tagged with each segment whose name occurs in the city.

    An expression over the short segment list replaces a join, so no row
    leaves its partition; a city can fall in several segments.
    """
    return baskets.select("business_id", "category",
                          F.explode(_segment_array(segments)).alias("segment"))


def segment_basket_counts(baskets: DataFrame, segments: Sequence[str] = tuple(SEGMENT_SUPPORT)) -> DataFrame:
    """Distinct baskets per segment; every segment appears, 0 when empty."""
    spark = baskets.sparkSession
    names = spark.createDataFrame([(s,) for s in segments], "segment string")
    counts = (segmented(baskets, segments).groupBy("segment")
              .agg(F.count_distinct("business_id").alias("baskets")))
    return (names.join(F.broadcast(counts), "segment", "left")
            .select("segment", F.coalesce("baskets", F.lit(0)).cast("bigint").alias("baskets")))


def transactions(baskets: DataFrame, segments: Sequence[str] = tuple(SEGMENT_SUPPORT)) -> DataFrame:
    """One row per (segment, basket) with the basket's item set."""
    return (segmented(baskets, segments).groupBy("segment", "business_id")
            .agg(F.collect_set("category").alias("items")))


def frequent_itemsets(baskets: DataFrame, support: Mapping[str, int] = SEGMENT_SUPPORT) -> DataFrame:
    """Every itemset held by at least the segment's minimum number of baskets.

    FP-growth takes its threshold as a fraction and rounds ``fraction * N``
    up, so ``(min_count - 0.5) / N`` gives exactly ``min_count``.  A segment
    with fewer baskets than its minimum has no frequent set and is skipped.
    """
    spark = baskets.sparkSession
    txn = transactions(baskets, tuple(support)).persist()
    sizes = {r["segment"]: r["n"] for r in txn.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}

    def mine(segment: str, min_count: int, n: int) -> DataFrame:
        model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n,
                         minConfidence=1.0).fit(txn.where(F.col("segment") == segment))
        sets = model.freqItemsets.where(F.col("freq") >= min_count)
        return sets.select(F.lit(segment).alias("segment"),
                           F.array_sort("items").alias("items"),
                           F.size("items").alias("level"),
                           F.col("freq").cast("bigint").alias("support_count"))

    # segments are mined independently, so their fits run side by side
    tasks = {segment: (lambda s=segment, m=min_count: mine(s, m, sizes[s]))
             for segment, min_count in support.items()
             if sizes.get(segment, 0) > 0 and sizes.get(segment, 0) >= min_count}
    results, failures = run_all(tasks)
    if failures:
        raise next(iter(failures.values()))
    parts = [results[segment] for segment in support if segment in results]
    if not parts:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frequent_items(baskets: DataFrame, support: Mapping[str, int] = SEGMENT_SUPPORT) -> DataFrame:
    """Categories held by at least the segment's minimum number of baskets.

    Returns (segment, category, support_count), by category.
    """
    least = F.create_map(*[F.lit(x) for item in support.items() for x in item])
    return (segmented(baskets, tuple(support)).where(F.col("category").isNotNull()).distinct()
            .groupBy("segment", "category").agg(F.count(F.lit(1)).alias("support_count"))
            .where(F.col("support_count") >= least[F.col("segment")])
            .orderBy("segment", "category"))


def itemset_level_counts(itemsets: DataFrame) -> DataFrame:
    """Number of frequent itemsets per segment and size."""
    return itemsets.groupBy("segment", "level").agg(F.count(F.lit(1)).alias("itemsets"))


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Every itemset of two or more items with each item left out in turn.

    One row per (segment, items, consequent) with ``antecedent`` the other
    items, still sorted; ``support_count`` is the itemset's support.
    """
    return (itemsets.where(F.col("level") >= 2)
            .select("segment", "items", "support_count", F.explode("items").alias("consequent"))
            .withColumn("antecedent", F.array_except("items", F.array("consequent"))))


def association_rules(itemsets: DataFrame, basket_counts: DataFrame,
                      min_confidence: tuple[int, int] = MIN_CONFIDENCE,
                      min_lift: tuple[int, int] = MIN_LIFT) -> DataFrame:
    """Single-consequent rules ``I - {y} -> y`` with confidence and lift above the bounds.

    Both tests are strict and use exact integer arithmetic:
    ``n(I) * q > p * n(I - y)`` for confidence ``p/q`` and
    ``n(I) * N * q > p * n(I - y) * n(y)`` for lift ``p/q``.
    """
    conf_num, conf_den = min_confidence
    lift_num, lift_den = min_lift
    big = "decimal(38,0)"
    rules = rule_candidates(itemsets)
    ante = itemsets.select("segment", F.col("items").alias("antecedent"),
                           F.col("support_count").alias("n_antecedent"))
    single = itemsets.where(F.col("level") == 1).select(
        "segment", F.col("items")[0].alias("consequent"), F.col("support_count").alias("n_consequent"))
    joined = (rules.join(ante, ["segment", "antecedent"])
              .join(single, ["segment", "consequent"])
              .join(F.broadcast(basket_counts), "segment"))
    n_i = F.col("support_count").cast(big)
    n_a = F.col("n_antecedent").cast(big)
    n_y = F.col("n_consequent").cast(big)
    n_all = F.col("baskets").cast(big)
    keep = ((n_i * conf_den > n_a * conf_num)
            & (n_i * n_all * lift_den > n_a * n_y * lift_num))
    return joined.where(keep).select(
        "segment", "antecedent", "consequent", "support_count",
        (F.col("support_count") / F.col("n_antecedent")).alias("confidence"),
        (F.col("support_count").cast("double") * F.col("baskets").cast("double")
         / (F.col("n_antecedent").cast("double") * F.col("n_consequent").cast("double"))).alias("lift"),
    )
