"""Mining jobs: baskets, segment sizes, frequent itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.concurrent import run_all
from reviewlake.operators import mining, quality
from reviewlake.plans.feeds import table
from reviewlake.plans.warehouse import Warehouse
from reviewlake.sources.tables import materialize_if_absent


def _baskets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return mining.restaurant_baskets(table(spark, feed_dir, "business"),
                                     table(spark, feed_dir, "business_category"))


def restaurant_baskets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store the basket table; return the stored table."""
    return Warehouse.fresh(spark, "baskets").put("baskets", _baskets(spark, feed_dir))


def materialized_baskets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the baskets under a new name only if absent, and read them back."""
    wh = Warehouse.fresh(spark, "materialize")
    return materialize_if_absent(spark, wh.path("baskets"), lambda: _baskets(spark, feed_dir))


def segment_basket_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct restaurant baskets per city segment."""
    return mining.segment_basket_counts(_baskets(spark, feed_dir))


def frequent_itemsets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category sets held by at least each segment's minimum number of baskets."""
    return mining.frequent_itemsets(_baskets(spark, feed_dir))


def frequent_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Single categories held by at least each segment's minimum number of baskets."""
    return mining.frequent_items(_baskets(spark, feed_dir))


def itemset_level_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Number of frequent itemsets per segment and size."""
    return mining.itemset_level_counts(frequent_itemsets(spark, feed_dir))


def association_rules(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Single-consequent rules with confidence above 0.6 and lift above 1."""
    baskets = _baskets(spark, feed_dir)
    # the itemsets feed three joins; keep them rather than mine three times
    itemsets = mining.frequent_itemsets(baskets).persist()
    return mining.association_rules(itemsets, mining.segment_basket_counts(baskets))


def city_rule_mining(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole mining job, recomputed from the feeds on every run.

    Stores the baskets, the id-length and city-domain flags and the frequent
    itemsets (partitioned by segment and level) in a new folder, then derives
    the rules from the stored itemsets.
    """
    wh = Warehouse.fresh(spark, "mining")
    baskets = wh.put("baskets", _baskets(spark, feed_dir))
    # the flag reports, the itemsets and the segment sizes are independent
    _, failures = run_all({
        "id_length": lambda: wh.write("flags/id_length", quality.validate_id_length(baskets)),
        "city_domain": lambda: wh.write("flags/city_domain", quality.validate_city_domain(baskets)),
        "itemsets": lambda: wh.write("itemsets", mining.frequent_itemsets(baskets),
                                     partition_by=["segment", "level"]),
        "basket_counts": lambda: wh.write("basket_counts", mining.segment_basket_counts(baskets)),
    })
    if failures:
        raise next(iter(failures.values()))
    # without a frequent itemset there is no file to take the schema from
    itemsets = wh.read("itemsets", mining.ITEMSET_SCHEMA).select("segment", "items", "level", "support_count")
    return mining.association_rules(itemsets, wh.read("basket_counts"))




def tagged_category_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All category rows of businesses tagged 'Restaurants'."""
    return mining.tagged_category_rows(table(spark, feed_dir, "business_category"))


def rule_candidates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every frequent itemset of two or more items with each item left out in turn."""
    itemsets = mining.frequent_itemsets(_baskets(spark, feed_dir))
    return mining.rule_candidates(itemsets).select("segment", "items", "antecedent", "consequent",
                                                   "support_count")
