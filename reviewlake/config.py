"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs.  Adaptive execution lets
# Spark coalesce small shuffle partitions and split skewed join partitions at
# run time; the hot business and the hot user make skew handling matter.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # target size of a post-shuffle partition; AQE merges smaller ones
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # a partition this much above the median, and above the size below, is split
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # input splits: review text is wide, so keep scan tasks moderate
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables or cut lineage write below it.  The session must
    carry the setting, because executors can't see a folder of one machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/reviewlake/{label}-{uuid.uuid4().hex[:12]}"
