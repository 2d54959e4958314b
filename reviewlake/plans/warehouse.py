"""A folder of committed tables below the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import storage
from reviewlake.config import new_run_dir


class Warehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A warehouse in a new folder below ``spark.checkpoint.dir``."""
        return cls(spark, new_run_dir(spark, label))

    def path(self, name: str) -> str:
        """Folder of table ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when table ``name`` is committed."""
        return storage.table_exists(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as the new committed table ``name``."""
        storage.write_table(df, self.path(name), partition_by)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read the committed table ``name``."""
        return storage.read_table(self.spark, self.path(name), schema)

    def register(self, name: str, table_name: str) -> str:
        """Name the committed table ``name`` in the session catalog.

        The table is registered as an external Parquet table over its folder,
        so ``spark.table(table_name)`` and SQL read it; with a shared
        metastore the name outlives the session.
        """
        if not self.spark.catalog.tableExists(table_name):
            self.spark.catalog.createTable(table_name, path=self.path(name), source="parquet")
        return table_name

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored table."""
        self.write(name, df)
        return self.read(name)
