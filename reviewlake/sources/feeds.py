"""Reading the raw feeds with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.sources.jsonl import parse_lines, read_lines


def _format_of(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith((".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")):
        return "json"
    return "parquet"


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read one feed with ``schema``; the schema is never inferred.

    A JSON line that is not one object fails the read instead of being dropped.  A key that is missing
    from a document reads as NULL and unknown keys are ignored; the same holds
    for Parquet columns.
    """
    fmt = fmt or _format_of(path)
    if fmt == "json":
        return parse_lines(read_lines(spark, path), schema)
    return spark.read.schema(schema).format(fmt).load(path)


FEED_SUFFIXES = (".parquet", ".jsonl", ".json")


def feed_path(feed_dir: str, feed: str, spark: SparkSession | None = None) -> str:
    """Location of a feed: ``<feed_dir>/<feed>.parquet``, or ``.jsonl`` / ``.json``.

    Without a session the Parquet name is returned; with one, the first
    suffix that exists is used.
    """
    base = f"{feed_dir.rstrip('/')}/{feed}"
    if spark is not None:
        from reviewlake import storage
        for suffix in FEED_SUFFIXES:
            if storage.path_exists(spark, base + suffix):
                return base + suffix
    return base + FEED_SUFFIXES[0]


def read_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """All five feeds of a folder, keyed by feed name."""
    return {name: read_feed(spark, feed_path(feed_dir, name, spark), schema)
            for name, schema in schemas.FEEDS.items()}
