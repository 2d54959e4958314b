"""Tables that are replaced as a whole, version by version.

A version's data is written to a folder of its own, which no reader looks at.
Publishing it creates one empty file whose name carries a number and the
version; the highest number is the current version.  Creating a file is one
step on every file system, so a reader sees either the old version or the new
one, and a job stopped before that step leaves the old one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake import storage


class VersionedTable:
    """One table below ``root`` with its published and unpublished versions."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` as a version that readers don't see yet; returns its name."""
        version = uuid.uuid4().hex
        df.to(self.schema).write.parquet(f"{self.root}/data/{version}")
        return version

    def publish(self, version: str) -> None:
        """Make a staged version the current one."""
        published = self._published()
        number = published[-1][0] + 1 if published else 1
        storage.create_marker(self.spark, f"{self.root}/published/{number:012d}-{version}")

    def _published(self) -> list[tuple[int, str]]:
        names = [name.split("-", 1) for name in storage.list_files(self.spark, f"{self.root}/published")]
        return sorted((int(number), version) for number, version in names)

    def current(self) -> str | None:
        """Name of the current version, or None before the first."""
        published = self._published()
        return published[-1][1] if published else None

    def read_version(self, version: str) -> DataFrame:
        """The rows of one version, published or not."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{version}")

    def read(self) -> DataFrame:
        """The rows of the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no published version of {self.root}")
        return self.read_version(version)
