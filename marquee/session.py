"""Session settings for running the jobs on a large cluster.

The jobs set no configuration themselves; these are the settings they are
designed for.  Adaptive execution re-plans joins from measured sizes
(broadcasting only sides under the threshold), coalesces small shuffle
partitions and splits skewed ones, so one hot film or one hot IMDb id does
not land on a single task.
"""

from __future__ import annotations


def cluster_settings(advisory_partition_mb: int = 256, broadcast_mb: int = 64) -> dict[str, str]:
    """Spark settings for large inputs: pass them to ``SparkSession.builder.config``."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{advisory_partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (per-film counts) off the JVM heap, with incremental checkpoints.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
