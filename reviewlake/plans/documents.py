"""Document jobs: nesting, flat JSON documents, null removal, export and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.concurrent import run_all
from reviewlake.operators import documents
from reviewlake.plans import load
from reviewlake.plans.feeds import table, tables
from reviewlake.plans.warehouse import Warehouse
from reviewlake.sources.jsonl import read_lines, write_jsonl


def business_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each business with the list of its categories."""
    return documents.business_documents(table(spark, feed_dir, "business"),
                                        table(spark, feed_dir, "business_category"))


def user_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each user with the lists of their friends and elite years."""
    return documents.user_documents(table(spark, feed_dir, "user_table"),
                                    table(spark, feed_dir, "user_friend"),
                                    table(spark, feed_dir, "user_elite"))


def review_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One JSON document per review row, explicit nulls."""
    return documents.flat_documents(table(spark, feed_dir, "review"))


def checkin_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One JSON document per check-in row, not regrouped by business."""
    return documents.flat_documents(table(spark, feed_dir, "checkin"))


def tip_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One JSON document per tip row, explicit nulls."""
    return documents.flat_documents(table(spark, feed_dir, "tip"))


def remove_nulls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Business and user documents cleaned of nulls and empty containers."""
    return (documents.remove_nulls(business_documents(spark, feed_dir), "business")
            .unionByName(documents.remove_nulls(user_documents(spark, feed_dir), "user")))


def _export(spark: SparkSession, feed_dir: str, wh: Warehouse) -> None:
    """Write the five document sets side by side, one folder each."""
    _, failures = run_all({name: (lambda n=name, d=docs: write_jsonl(d, wh.path(f"exports/{n}")))
                           for name, docs in load.document_sets(tables(spark, feed_dir)).items()})
    if failures:
        raise next(iter(failures.values()))


def export_jsonl(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the five document sets as JSON lines; return the written lines."""
    wh = Warehouse.fresh(spark, "export")
    _export(spark, feed_dir, wh)
    parts = [read_lines(spark, wh.path(f"exports/{name}"))
             .select(F.lit(name).alias("collection"), F.col("value").alias("doc"))
             for name in load.COLLECTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_collections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the documents, then clean and append them to the five collections."""
    wh = Warehouse.fresh(spark, "collections")
    _export(spark, feed_dir, wh)
    for name, collection in load.COLLECTIONS.items():
        load.load_collection(spark, wh, name, collection, "1")
    return load.read_collections(wh)


def category_lists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each business id with the list of its category pieces."""
    return documents.category_lists(table(spark, feed_dir, "business_category"))
