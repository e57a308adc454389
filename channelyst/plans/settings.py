"""Session settings sized to the input, for running the jobs on a cluster.

The jobs never choose partition counts themselves; they rely on these settings
and on adaptive query execution to size shuffles and split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of shuffle data per task after adaptive coalescing.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# A joined table of at most this many bytes is sent whole to every executor; Spark measures it.
BROADCAST_BYTES = 64 * 1024 * 1024


def cluster_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores.

    Shuffle partitions start at one per 128 MiB of input (at least two waves of
    tasks), and adaptive execution coalesces small ones and splits skewed ones, so
    a SKU holding a large share of all orders is spread over several tasks in
    the few joins that meet order rows.
    """
    partitions = max(2 * cores, input_bytes // TARGET_PARTITION_BYTES)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def apply(spark: SparkSession, input_bytes: int, cores: int) -> None:
    for key, value in cluster_settings(input_bytes, cores).items():
        spark.conf.set(key, value)
