"""A load that publishes a table only when its declared keys and references hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.concurrent import run_all
from reviewlake.operators import quality
from reviewlake.plans.feeds import feed, tables
from reviewlake.plans.load import QUARANTINE_SOURCES, TABLE_ORDER, LoadFailed
from reviewlake.plans.warehouse import Warehouse
from reviewlake.versions import VersionedTable

# Baskets are derived for mining and never loaded.
REFERENCES = tuple(r for r in quality.FOREIGN_KEYS if r[0] in TABLE_ORDER)


def stored_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """The versions of table ``name`` in the warehouse at ``root``."""
    return VersionedTable(spark, f"{root}/versioned/{name}", schemas.TABLES[name])


def load_checked(spark: SparkSession, feed_dir: str, root: str, strict: bool = False) -> DataFrame:
    """Load the five feeds into the warehouse at ``root``, table by table if sound.

    Every table is written as a version that readers don't see, checked there,
    and published if it breaks no key and no reference of its own columns.
    References are checked against the parents of the same load, published or
    not.  A refused table keeps the version published before.  Returns one row
    per table with its rows, the values that break a key or a reference, and
    whether it was published.  With ``strict`` the job fails after publishing
    the sound tables when any table was refused.
    """
    wh = Warehouse(spark, root)
    stored = {name: stored_table(spark, root, name) for name in TABLE_ORDER}
    plans = tables(spark, feed_dir)
    versions, failures = run_all({name: (lambda n=name: stored[n].stage(plans[n])) for name in TABLE_ORDER})
    if failures:
        raise LoadFailed(f"tables failed: {sorted(failures)}") from next(iter(failures.values()))
    load_id = versions["business"]  # unique to this load
    for name, rejects in QUARANTINE_SOURCES.items():
        wh.write(f"quarantine/{name}/load={load_id}", rejects(feed(spark, feed_dir, name)))

    staged = {name: stored[name].read_version(versions[name]) for name in TABLE_ORDER}
    child = F.substring_index("relationship", ".", 1).alias("table_name")
    found = (quality.audit_primary_keys(staged).select("table_name", F.lit("key").alias("kind"))
             .unionAll(quality.audit_foreign_keys(staged, REFERENCES).select(child, F.lit("reference")))
             .groupBy("table_name", "kind").count().collect())
    broken = {(r["table_name"], r["kind"]): r["count"] for r in found}
    rows = []
    for name in TABLE_ORDER:
        keys, references = broken.get((name, "key"), 0), broken.get((name, "reference"), 0)
        if not keys and not references:
            stored[name].publish(versions[name])
        rows.append((name, staged[name].count(), keys, references, not keys and not references))
    refused = [r[0] for r in rows if not r[4]]
    if strict and refused:
        raise quality.AuditFailed(f"refused tables: {refused}")
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, key_violations bigint, reference_violations bigint, published boolean")


def strict_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The checked load into a new warehouse; one row per table."""
    return load_checked(spark, feed_dir, Warehouse.fresh(spark, "strict-load").root)
