"""The load: five feeds into eight typed tables, quarantine, audits, document
exports and collections.

Every output is a committed folder (see :mod:`reviewlake.storage`), and the
load skips any output that is already committed.  Running the load again after
it was stopped therefore finishes the remaining outputs only, and running it
when everything is done changes nothing.  The five feeds are loaded
independently: a failing feed does not stop the others' tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas, storage
from reviewlake.operators import documents, ingest, mining, quality
from reviewlake.concurrent import run_all
from reviewlake.plans.feeds import TABLE_SOURCES, feed
from reviewlake.plans.warehouse import Warehouse
from reviewlake.functions.documents import clean_document
from reviewlake.sources.jsonl import read_documents, write_jsonl
from reviewlake.sources.tables import append_table

QUARANTINE_SOURCES = {
    "member_feed": ingest.user_rejects,
    "review_feed": ingest.review_rejects,
    "tip_feed": ingest.tip_rejects,
    "checkin_feed": ingest.checkin_rejects,
}

# Exported document set -> collection it is loaded into.
COLLECTIONS = {"business": "Business", "user": "Users", "review": "Review",
               "checkin": "Checkin", "tip": "Tip"}

TABLE_ORDER = tuple(TABLE_SOURCES)

# Bucket keys for a bucketed load.  Only tables whose key is unique or
# repeats a bounded number of times are bucketed; check-ins, reviews and tips
# are not bucketed by business, because one business can hold a third of
# their rows and its bucket would become one oversized task.
BUCKET_KEYS = {
    "business": "business_id",
    "business_category": "business_id",
    "user_table": "user_id",
    "user_friend": "user_id",
    "user_elite": "user_id",
}


class LoadFailed(RuntimeError):
    """Raised after the load when one or more feeds could not be loaded."""


def _quarantine(name: str) -> str:
    return f"quarantine/{name}"


def _table_writer(wh: Warehouse, catalog_prefix: str | None, buckets: int | None
                  ) -> Callable[[str, DataFrame], None]:
    def write(table_name: str, df: DataFrame) -> None:
        if catalog_prefix is not None and buckets and table_name in BUCKET_KEYS:
            storage.write_bucketed_table(df, wh.path(f"tables/{table_name}"), f"{catalog_prefix}{table_name}",
                                         BUCKET_KEYS[table_name], buckets)
        else:
            wh.write(f"tables/{table_name}", df)
    return write


def ingest_feed_tables(spark: SparkSession, feed_dir: str, wh: Warehouse, feed_name: str,
                       on_step: Callable[[str], None] | None = None,
                       write: Callable[[str, DataFrame], None] | None = None) -> None:
    """Write the tables and quarantine of one feed, skipping committed ones."""
    write = write or _table_writer(wh, None, None)
    source = feed(spark, feed_dir, feed_name)
    for table_name, (src, make) in TABLE_SOURCES.items():
        if src == feed_name and not wh.exists(f"tables/{table_name}"):
            write(table_name, make(source))
            if on_step:
                on_step(f"tables/{table_name}")
    if feed_name in QUARANTINE_SOURCES and not wh.exists(_quarantine(feed_name)):
        wh.write(_quarantine(feed_name), QUARANTINE_SOURCES[feed_name](source))
        if on_step:
            on_step(_quarantine(feed_name))


def stored_tables(wh: Warehouse, catalog_prefix: str | None = None) -> dict[str, DataFrame]:
    """The eight stored tables, by catalog name when they are registered."""
    if catalog_prefix is not None:
        return {name: wh.spark.table(f"{catalog_prefix}{name}") for name in TABLE_ORDER}
    return {name: wh.read(f"tables/{name}", schemas.TABLES[name]) for name in TABLE_ORDER}


def register_tables(wh: Warehouse, catalog_prefix: str, buckets: int | None = None) -> None:
    """Name the eight committed tables in the catalog, with their bucket layout."""
    for name in TABLE_ORDER:
        table_name = f"{catalog_prefix}{name}"
        if wh.spark.catalog.tableExists(table_name):
            continue
        if buckets and name in BUCKET_KEYS:
            storage.register_bucketed(wh.spark, wh.path(f"tables/{name}"), table_name,
                                      schemas.TABLES[name], BUCKET_KEYS[name], buckets)
        else:
            wh.register(f"tables/{name}", table_name)


def document_sets(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five document sets, as typed rows (nested lists kept as arrays)."""
    return {
        "business": documents.business_documents(tables["business"], tables["business_category"]),
        "user": documents.user_documents(tables["user_table"], tables["user_friend"], tables["user_elite"]),
        "review": tables["review"],
        "checkin": tables["checkin"],
        "tip": tables["tip"],
    }


def _step(wh: Warehouse, name: str, make: Callable[[], DataFrame],
          on_step: Callable[[str], None] | None) -> None:
    if not wh.exists(name):
        wh.write(name, make())
        if on_step:
            on_step(name)


def run_load(spark: SparkSession, feed_dir: str, wh: Warehouse,
             on_step: Callable[[str], None] | None = None, load_id: str = "load",
             catalog_prefix: str | None = None, buckets: int | None = None,
             strict: bool = False) -> DataFrame:
    """Run (or finish) the whole load into ``wh``; returns per-table row counts.

    ``on_step`` is called with the name of every output as it is committed.
    With ``catalog_prefix`` the eight tables are also registered in the
    session catalog as ``<prefix><table>``; adding ``buckets`` writes the
    tables of :data:`BUCKET_KEYS` bucketed, so the document and audit joins
    between them run without a shuffle.  With ``strict`` the load fails when
    a key audit finds any row.
    """
    if buckets and catalog_prefix is None:
        raise ValueError("buckets need a catalog_prefix")
    write = _table_writer(wh, catalog_prefix, buckets)
    _, failures = run_all({
        feed_name: (lambda f=feed_name: ingest_feed_tables(spark, feed_dir, wh, f, on_step, write))
        for feed_name in schemas.FEEDS})
    if failures:
        raise LoadFailed(f"feeds failed: {sorted(failures)}") from next(iter(failures.values()))

    if catalog_prefix is not None:
        register_tables(wh, catalog_prefix, buckets)
    tables = stored_tables(wh, catalog_prefix)
    baskets = mining.restaurant_baskets(tables["business"], tables["business_category"])
    audit_inputs = dict(tables, baskets=baskets)
    audits = {
        "audits/primary_keys": lambda: _step(
            wh, "audits/primary_keys", lambda: quality.audit_primary_keys(tables, strict=strict), on_step),
        "audits/foreign_keys": lambda: _step(
            wh, "audits/foreign_keys", lambda: quality.audit_foreign_keys(audit_inputs, strict=strict), on_step),
    }
    exports = {f"exports/{doc_name}": (lambda n=doc_name, d=doc_df: _export_and_load(
        spark, wh, n, d, load_id, on_step)) for doc_name, doc_df in document_sets(tables).items()}
    _, failures = run_all({**audits, **exports}, workers=len(audits) + len(exports))
    if failures:
        raise next(iter(failures.values()))
    return table_counts(wh)


def _export_and_load(spark: SparkSession, wh: Warehouse, doc_name: str, docs: DataFrame,
                     load_id: str, on_step: Callable[[str], None] | None) -> None:
    if not wh.exists(f"exports/{doc_name}"):
        write_jsonl(docs, wh.path(f"exports/{doc_name}"))
        if on_step:
            on_step(f"exports/{doc_name}")
    load_collection(spark, wh, doc_name, COLLECTIONS[doc_name], load_id, on_step)


def load_collection(spark: SparkSession, wh: Warehouse, doc_name: str, collection: str,
                    load_id: str, on_step: Callable[[str], None] | None = None) -> None:
    """Clean one exported document set and add it to its collection.

    Each load adds its documents as one committed part ``load=<load_id>``,
    so a resumed load adds them once, while a new load id adds them again.
    """
    name = f"collections/{collection}/load={load_id}"
    if wh.exists(name):
        return
    schema = {"business": schemas.BUSINESS_DOCUMENT, "user": schemas.USER_DOCUMENT,
              "review": schemas.REVIEW, "checkin": schemas.CHECKIN, "tip": schemas.TIP}[doc_name]
    docs = read_documents(spark, wh.path(f"exports/{doc_name}"), schema)
    wh.write(name, docs.select(clean_document(docs).alias("doc")))
    if on_step:
        on_step(name)


def read_collections(wh: Warehouse) -> DataFrame:
    """Every stored document as (collection, doc)."""
    spark = wh.spark
    parts = []
    for collection in COLLECTIONS.values():
        root = wh.path(f"collections/{collection}")
        parts.append(spark.read.schema("doc string").parquet(root)
                     .select(F.lit(collection).alias("collection"), "doc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) of the eight stored tables."""
    spark = wh.spark
    parts = [wh.read(f"tables/{name}").select(F.lit(name).alias("table_name")) for name in TABLE_ORDER]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    return spark.createDataFrame([(name, counts.get(name, 0)) for name in TABLE_ORDER],
                                 "table_name string, row_count bigint")


def load_all_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole load into a new warehouse; one row per table with its row count."""
    return run_load(spark, feed_dir, Warehouse.fresh(spark, "load"))


def resume_load(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Finish a load into the existing warehouse at ``root``."""
    return run_load(spark, feed_dir, Warehouse(spark, root))


# -- single-table ingest jobs ---------------------------------------------------

def _ingest_job(spark: SparkSession, feed_dir: str, table_name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"ingest-{table_name}")
    src, make = TABLE_SOURCES[table_name]
    source = feed(spark, feed_dir, src)
    wh.write(f"tables/{table_name}", make(source))
    # a row is quarantined only for what keeps it out of this table
    if src in QUARANTINE_SOURCES and table_name != "user_friend":
        reason = ingest.INVALID_ELITE if table_name == "user_elite" else ingest.INVALID_TIME
        wh.write(_quarantine(src), QUARANTINE_SOURCES[src](source).where(F.col("reason") == reason))
    return wh.read(f"tables/{table_name}")


def ingest_business(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the business table; return it as stored."""
    return _ingest_job(spark, feed_dir, "business")


def ingest_business_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load one category row per comma-separated piece, untrimmed."""
    return _ingest_job(spark, feed_dir, "business_category")


def ingest_business_category_trimmed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category rows with surrounding spaces removed from each piece."""
    return ingest.business_category(feed(spark, feed_dir, "biz_feed"), trim=True)


def ingest_user(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the user table, quarantining invalid sign-up times."""
    return _ingest_job(spark, feed_dir, "user_table")


def ingest_user_elite(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load one row per elite year, quarantining unreadable lists."""
    return _ingest_job(spark, feed_dir, "user_elite")


def ingest_user_friend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load one row per friend id, untrimmed."""
    return _ingest_job(spark, feed_dir, "user_friend")


def ingest_user_friend_trimmed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Friend rows with surrounding spaces removed from each id."""
    return ingest.user_friend(feed(spark, feed_dir, "member_feed"), trim=True)


def ingest_tip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the tip table, quarantining invalid times."""
    return _ingest_job(spark, feed_dir, "tip")


def ingest_checkin(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load one row per check-in time, quarantining documents with an invalid time."""
    return _ingest_job(spark, feed_dir, "checkin")


def ingest_review(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the review table with every version, quarantining invalid times."""
    return _ingest_job(spark, feed_dir, "review")


def elite_year_lists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each user's elite years as an integer list."""
    return ingest.elite_year_lists(feed(spark, feed_dir, "member_feed"))


def tip_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed tip rows, text and date renamed, without storing them."""
    return ingest.tip(feed(spark, feed_dir, "tip_feed"))


def feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every refused feed row with its reason, written as the quarantine table."""
    feeds = {name: feed(spark, feed_dir, name) for name in schemas.FEEDS}
    wh = Warehouse.fresh(spark, "quarantine")
    return wh.put("quarantine/all", ingest.feed_rejects(feeds))


def reject_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows the load refuses, counted per feed and reason."""
    feeds = {name: feed(spark, feed_dir, name) for name in schemas.FEEDS}
    return (ingest.feed_rejects(feeds).groupBy("feed", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def append_tip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append the tip table's rows to a new fixed-schema table and read it back."""
    wh = Warehouse.fresh(spark, "append")
    return append_table(ingest.tip(feed(spark, feed_dir, "tip_feed")), wh.path("tip"), schemas.TIP)
