"""Keyed merge of review deliveries: the latest version of each review wins.

The store is merge-on-read.  Each merged batch is reduced to its latest row
per key and committed as its own partition ``batches/batch=<id>``; a batch id
that is already committed is skipped, so replaying a batch after a failure
changes nothing.  Reading reduces the newest snapshot and the batches after
it to the latest row per key: one shuffle on the key.  ``compact`` writes a new snapshot so that reads
stay proportional to the table, not to the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewlake import storage


def latest_versions(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per ``key`` (a column or several): the row with the greatest ``order``.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic and identical rows collapse into one.  Keys are nearly
    unique, so rows are dealt by key first: reducing them before the shuffle
    would sort every row twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return (df.repartition(*keys).groupBy(*keys).agg(best)
            .select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]))


class VersionedStore:
    """A table of the latest version per key, fed by idempotent batch merges.

    Batch ids are non-negative integers; a snapshot ``upto=<k>`` holds the
    merged state of every batch up to ``k``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 key: str | Sequence[str], order: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order

    def _batches(self) -> str:
        return f"{self.root}/batches"

    def _snapshot(self, upto: int) -> str:
        return f"{self.root}/snapshots/upto={upto}"

    def merge(self, rows: DataFrame, batch_id: int) -> bool:
        """Merge ``rows`` as batch ``batch_id``; False when it was merged before."""
        path = f"{self._batches()}/batch={int(batch_id)}"
        if storage.table_exists(self.spark, path):
            return False
        storage.write_table(latest_versions(rows.to(self.schema), self.key, self.order), path)
        return True

    def merge_reported(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``rows`` as batch ``batch_id`` and tell what became of each key.

        Returns the key, ``action``, ``old`` and ``new``: the key's greatest
        ``order`` value before and after.  The action is 'inserted' for a new
        key, 'updated' when the rows hold a later version, else 'stale'; a stale
        key's stored row stays as it is.  The report is stored with the batch,
        so merging a batch id again returns the same report and changes nothing.
        """
        keys = [self.key] if isinstance(self.key, str) else list(self.key)
        rows, path = rows.to(self.schema), f"{self.root}/reports/batch={int(batch_id)}"
        if not storage.table_exists(self.spark, path):
            delivered = rows.groupBy(*keys).agg(F.max(self.order).alias("delivered"))
            stored = self._state(batch_id - 1).select(*keys, F.col(self.order).alias("old"), F.lit(True).alias("known"))
            known, later = F.col("known").isNotNull(), F.col("old").isNull() | (F.col("delivered") > F.col("old"))
            report = delivered.join(stored, keys, "left").select(
                *keys, F.when(~known, "inserted").when(later, "updated").otherwise("stale").alias("action"),
                "old", F.greatest("old", "delivered").alias("new"))
            storage.write_table(report, path)
        report = storage.read_table(self.spark, path)
        self.merge(rows.join(report.where("action <> 'stale'").select(*keys), keys, "left_semi"), batch_id)
        return report

    def latest_snapshot(self) -> int | None:
        """Batch id covered by the newest committed snapshot, if any."""
        done = [int(name.split("=", 1)[1]) for name in storage.list_dirs(self.spark, f"{self.root}/snapshots")
                if name.startswith("upto=") and storage.table_exists(self.spark, self._snapshot(
                    int(name.split("=", 1)[1])))]
        return max(done) if done else None

    def _parts(self, upto: int | None = None) -> tuple[list[DataFrame], int]:
        """The newest usable snapshot and the batches after it, and how many
        reduced pieces (snapshot and batches) they hold."""
        names = self.schema.fieldNames()
        snap = self.latest_snapshot()
        if upto is not None and snap is not None and snap > upto:
            snap = None
        frames = []
        if snap is not None:
            frames.append(self.spark.read.schema(self.schema).parquet(self._snapshot(snap)))
        batch_ids = sorted(int(n.split("=", 1)[1]) for n in storage.list_dirs(self.spark, self._batches())
                           if n.startswith("batch="))
        batch_ids = [b for b in batch_ids if (snap is None or b > snap) and (upto is None or b <= upto)]
        if batch_ids:
            with_batch = StructType(self.schema.fields + [StructField("batch", LongType(), True)])
            batches = self.spark.read.schema(with_batch).parquet(self._batches())
            frames.append(batches.where(F.col("batch").isin(*batch_ids)).select(*names))
        return frames, (snap is not None) + len(batch_ids)

    def _state(self, upto: int | None = None) -> DataFrame:
        """The current rows.  Every piece is already one row per key, so a
        single piece is returned as it is and only several are reduced."""
        frames, pieces = self._parts(upto)
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return latest_versions(out, self.key, self.order) if pieces > 1 else out

    def read(self) -> DataFrame:
        """The current table: one row per key, latest version."""
        return self._state()

    def compact(self, upto: int) -> None:
        """Write the merged state of all batches up to ``upto`` as a snapshot."""
        path = self._snapshot(int(upto))
        if not storage.table_exists(self.spark, path):
            storage.write_table(self._state(upto), path)
