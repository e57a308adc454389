"""Cluster settings scale shuffle partitions with the input and keep adaptive execution on."""

from __future__ import annotations

from channelyst.plans.settings import TARGET_PARTITION_BYTES, cluster_settings


def test_partitions_follow_the_input():
    small = cluster_settings(10 * 1024 * 1024, cores=8)
    big = cluster_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
