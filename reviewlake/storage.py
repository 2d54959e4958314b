"""Committed tables on a Hadoop-compatible file system.

A table is a Parquet folder.  It is written under a staging name beside its
final path and renamed into place when Spark's write job has committed, so a
reader either sees the whole table or no table.  A job stopped part way leaves
only a staging folder, which readers never look at.

File-system calls go through the JVM gateway of a classic Spark session, so
they reach whatever file system the cluster configures (HDFS, object stores,
local disk) with the cluster's own credentials.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (none when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails when it exists."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table sits at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, src_path = _fs(spark, src)
    _, dst_path = _fs(spark, dst)
    if fs.exists(dst_path):
        # a rename onto an existing folder would nest the data inside it
        raise FileExistsError(dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src_path, dst_path):
        raise RuntimeError(f"could not move {src} to {dst}")


def staging_path(path: str) -> str:
    """A fresh sibling of ``path`` whose name starts with '_', which Spark's
    file listing treats as hidden, so partition discovery never reads it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def commit_staged(spark: SparkSession, staging: str, path: str) -> None:
    """Move a fully written staging folder to its final name."""
    _rename(spark, staging, path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new committed table at ``path``.

    Fails when a committed table is already there; callers decide whether an
    existing table is reused (see :func:`materialize_if_absent`).
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        raise FileExistsError(path)
    staging = staging_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    commit_staged(spark, staging, path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a committed table with all its columns, in stored order."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no committed table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_bucketed_table(df: DataFrame, path: str, table_name: str, key: str, buckets: int) -> None:
    """Write ``df`` bucketed and sorted by ``key`` and register it as ``table_name``.

    Spark writes buckets only through a catalog table, so the data is written
    under a staging name and a temporary catalog entry, moved into place, and
    then registered with its bucket layout; later joins and aggregations on
    ``key`` with another table bucketed the same way need no shuffle.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        raise FileExistsError(path)
    staging = staging_path(path)
    temp_name = f"{table_name}_staging_{uuid.uuid4().hex[:8]}"
    (df.write.bucketBy(buckets, key).sortBy(key).format("parquet")
       .option("path", staging).saveAsTable(temp_name))
    spark.sql(f"DROP TABLE IF EXISTS {temp_name}")
    commit_staged(spark, staging, path)
    register_bucketed(spark, path, table_name, df.schema, key, buckets)


def register_bucketed(spark: SparkSession, path: str, table_name: str, schema,
                      key: str, buckets: int) -> None:
    """Register the bucketed folder at ``path`` as ``table_name`` with its layout."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
