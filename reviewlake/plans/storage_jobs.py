"""Jobs that exercise stored tables and JSON lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.plans.feeds import table
from reviewlake.plans.warehouse import Warehouse
from reviewlake.sources.jsonl import scan_jsonl as read_jsonl
from reviewlake.sources.jsonl import write_jsonl
from reviewlake.sources.tables import scan_table as read_stored


def scan_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the business table, register it under a name, and read it by that name."""
    wh = Warehouse.fresh(spark, "scan")
    wh.write("business", table(spark, feed_dir, "business"))
    name = wh.register("business", f"business_{uuid.uuid4().hex[:12]}")
    return read_stored(spark, name)


def scan_jsonl(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the review table as JSON lines and read it back with its schema."""
    wh = Warehouse.fresh(spark, "jsonl")
    write_jsonl(table(spark, feed_dir, "review"), wh.path("review"))
    return read_jsonl(spark, wh.path("review"), schemas.REVIEW)
