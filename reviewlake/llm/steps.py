"""Tables that a job writes between its steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewlake.config import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files.

    Spark would keep them until the driver happens to collect its garbage.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


class Steps:
    """Results of a job's steps, in a new folder below the shared one."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.names = spark, new_run_dir(spark, label), []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name that is new here, and read it back."""
        path = f"{self.root}/{name}"
        with brief_shuffles(self.spark):
            df.write.parquet(path)
        self.names.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete results that nothing reads any more."""
        for name in names:
            self.names.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def keep(self, *names: str) -> None:
        """Delete all results but these."""
        self.drop(*[n for n in self.names if n not in names])
