"""Stored tables: append with a fixed schema, write once, read by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake import storage


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of the table registered as ``name``, in stored order."""
    return spark.table(name)


def scan_path(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of the committed table at ``path``, in stored order."""
    return storage.read_table(spark, path)


def append_table(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append ``df`` to the table at ``path``, creating it with ``schema`` if absent.

    Rows are cast to ``schema`` by name first, so a result with other column
    order or wider types lands in the table's own layout.  Appending never
    rewrites rows already there; appending the same rows twice doubles them.
    """
    shaped = df.to(schema)
    shaped.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def materialize_if_absent(spark: SparkSession, path: str,
                          build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; computed by ``build`` and stored only when absent.

    An existing table is returned as it is, even if the inputs have changed
    since; nothing is recomputed.
    """
    if not storage.table_exists(spark, path):
        storage.write_table(build(), path)
    return storage.read_table(spark, path)
