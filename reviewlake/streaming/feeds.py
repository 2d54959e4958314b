"""Feeds read as streams, written to stored tables one micro-batch at a time.

Each micro-batch is committed as its own partition ``batch=<id>`` of the
target table and of the quarantine.  The stream's checkpoint replays an
uncommitted batch with the same rows and id after a restart, and a batch id
that is already committed is skipped, so a stop and restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewlake import schemas, storage
from reviewlake.operators import analytics, ingest
from reviewlake.operators.upsert import VersionedStore
from reviewlake.sources.jsonl import parse_lines


def read_feed_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None,
                     fmt: str | None = None) -> DataFrame:
    """A file feed (Parquet or JSON-lines files in a folder, or one file) as a stream.

    The file source lists folders; a single file is named by a one-file glob.
    A JSON line that is not one object fails the stream, as in batch reads.
    """
    path = path.rstrip("/")
    fmt = fmt or ("json" if path.lower().endswith((".json", ".jsonl")) else "parquet")
    if storage.is_file(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        return parse_lines(reader.text(path), schema)
    return reader.schema(schema).format(fmt).load(path)


def _commit_once(df: DataFrame, path: str) -> None:
    if not storage.table_exists(df.sparkSession, path):
        storage.write_table(df, path)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Micro-batches between two snapshots of the streamed review table.
COMPACT_EVERY = 50


def review_upsert_stream(spark: SparkSession, source: str, table_root: str, quarantine_root: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> VersionedStore:
    """Run the review feed stream into the versioned review table until caught up.

    Rows with an invalid time go to the quarantine; the rest are merged so
    that the latest version of each review wins, whatever the batch order.
    Every ``compact_every`` batches the table is snapshotted, so reads do not
    grow with the number of micro-batches.
    """
    store = VersionedStore(spark, table_root, schemas.REVIEW, "review_id", "review_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _commit_once(ingest.review_rejects(batch), f"{quarantine_root}/batch={batch_id}")
        store.merge(ingest.review(batch), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact(batch_id)

    _run(read_feed_stream(spark, source, schemas.REVIEW_FEED, files_per_batch), handle, checkpoint)
    return store


def checkin_stream(spark: SparkSession, source: str, table_root: str, quarantine_root: str,
                   checkpoint: str, files_per_batch: int | None = None) -> None:
    """Run the check-in feed stream into the check-in table until caught up."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _commit_once(ingest.checkin_rejects(batch), f"{quarantine_root}/batch={batch_id}")
        _commit_once(ingest.checkin(batch), f"{table_root}/batch={batch_id}")

    _run(read_feed_stream(spark, source, schemas.CHECKIN_FEED, files_per_batch), handle, checkpoint)


COUNTS_COMPACT_EVERY = 20  # micro-batches between snapshots of the counts

HOLIDAY_COUNTS = StructType([
    StructField("business_id", StringType(), True),
    StructField("holiday", StringType(), True),
    StructField("checkins", LongType(), True),
])


def holiday_counts_stream(spark: SparkSession, source: str, counts_root: str, quarantine_root: str,
                          checkpoint: str, files_per_batch: int | None = None) -> VersionedStore:
    """Keep holiday check-in counts per business current from the check-in stream.

    A stateful streaming aggregation holds one running count per (business,
    holiday) in Spark's state store; each micro-batch emits only the counts it
    changed, and these are merged into a keyed store where the larger count
    wins, so a replayed batch changes nothing.  No watermark is set: feed
    deliveries are not in time order, and a watermark would drop real rows.
    """
    store = VersionedStore(spark, counts_root, HOLIDAY_COUNTS, ["business_id", "holiday"], "checkins")
    stream = read_feed_stream(spark, source, schemas.CHECKIN_FEED, files_per_batch)
    labelled = analytics.holiday_rows(ingest.checkin(stream)).select("business_id", "holiday")
    counts = labelled.groupBy("business_id", "holiday").agg(F.count(F.lit(1)).alias("checkins"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)
        if batch_id % COUNTS_COMPACT_EVERY == COUNTS_COMPACT_EVERY - 1:
            store.compact(batch_id)

    rejects = (stream.writeStream.foreachBatch(
        lambda batch, batch_id: _commit_once(ingest.checkin_rejects(batch), f"{quarantine_root}/batch={batch_id}"))
        .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start())
    query.awaitTermination()
    rejects.awaitTermination()
    return store


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed micro-batches of a table, without the batch column."""
    if not storage.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
