"""Message topics as streams of ``(topic, partition, offset, key, value, timestamp)`` rows.

``read_topic`` uses Spark's Kafka source when its connector is on the class path. Any other stream
or table with a ``value`` column works with the decoders in :mod:`meadowlark.streaming.messages`;
``read_topic_dump`` reads a folder of such records (for instance an archive of a topic) as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a topic record, named as Spark's Kafka source names them.
TOPIC_RECORD_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP"
)


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               fail_on_data_loss: bool = False) -> DataFrame:
    """Subscribe to a topic from ``starting_offsets``; missing offsets are skipped, not fatal."""
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .load()
    )
    return stream.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def read_topic_dump(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Stream topic records landed as files, each file once, in arrival order."""
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).format(fmt).load(folder)
