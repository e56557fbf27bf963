"""Session settings for running the jobs over large inputs.

The jobs never change session settings themselves; the session's owner applies these before
running them. Shuffle partitions are sized from the input volume so that each reduce task
handles about ``target_partition_bytes``; adaptive execution then coalesces small partitions
and splits skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size in bytes of the files under ``paths`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def scale_settings(total_input_bytes: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings for a job reading ``total_input_bytes``."""
    partitions = max(200, total_input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Broadcast only what the planner measures as small; top-k lists are broadcast explicitly.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_scale_settings(spark: SparkSession, total_input_bytes: int, target_partition_bytes: int = 256 * MIB) -> None:
    """Apply ``scale_settings`` to a session before running the jobs."""
    for key, value in scale_settings(total_input_bytes, target_partition_bytes).items():
        spark.conf.set(key, value)
