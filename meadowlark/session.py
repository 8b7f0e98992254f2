"""Session settings for running the jobs on large inputs.

The jobs take whatever session they are given. These helpers size it for the data: shuffle
partitions from the input volume (so each reducer handles a few hundred megabytes and spills
little), adaptive execution to coalesce small partitions and split skewed ones at run time, file
splits that keep scan tasks around the same size, UTC for timestamps and zstd for Parquet.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on a cluster with ``cores`` task slots."""
    shuffle_partitions = max(2 * cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * MB)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "zstd",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
