"""Functional-dependency jobs over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import dependencies, references
from reviewlake.plans import normalization
from reviewlake.plans.feeds import table, tables
from reviewlake.plans.warehouse import Warehouse


def _review(spark: SparkSession, feed_dir: str) -> DataFrame:
    return table(spark, feed_dir, "review")


def fd_single_column(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dependencies of the review table with a one-column determinant."""
    return dependencies.fd_single_column(_review(spark, feed_dir), "review")


def fd_minimal_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Minimal two-column dependencies of the review table, NULL dependents ignored."""
    return dependencies.fd_minimal_pairs(_review(spark, feed_dir), "review")


def fd_minimal_pairs_nulls_equal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Minimal two-column dependencies of the review table, NULL as a value."""
    return dependencies.fd_minimal_pairs(_review(spark, feed_dir), "review",
                                         nulls=dependencies.NULLS_EQUAL)


def fd_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """review_id values with more than one distinct review_date."""
    return dependencies.fd_violations(table(spark, feed_dir, "review"),
                                      ["review_id"], "review_date", "dates")


def fd_schema_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dependencies of all eight tables, written as the report table."""
    report = dependencies.fd_schema_report(tables(spark, feed_dir))
    return Warehouse.fresh(spark, "fd-report").put("fd_report", report)


def near_dependencies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One-column dependencies of all eight tables that at most 1 % of the rows break."""
    return dependencies.near_dependencies(tables(spark, feed_dir))


def find_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Columns of the eight tables that refer to a key, whether declared or not."""
    return references.find_references(tables(spark, feed_dir))


def normalize_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The eight tables split and stored so that each fact stands once; one row per part."""
    return normalization.normalize_tables(tables(spark, feed_dir), Warehouse.fresh(spark, "normalized"))
