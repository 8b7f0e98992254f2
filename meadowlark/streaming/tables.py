"""Streams fed by tables, stream-static joins, snapshots and materialized refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meadowlark.operators.catalog import replace_annotated_table


def stream_from_table(spark: SparkSession, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows newly appended to an upstream table, as a stream; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(name)


def stream_static_join(stream: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a stream to a static table. Each micro-batch joins the table as it is then; rows
    already emitted are never revised by later dimension rows."""
    return stream.join(dim, list(keys), "left")


def table_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """Current contents of a stream-fed table, with cached file listings refreshed first."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialized_refresh(spark: SparkSession, query: DataFrame, name: str, comment: str,
                         properties: dict[str, str]) -> DataFrame:
    """Recompute a stored aggregate in full from its (stream-fed) inputs and replace the table."""
    replace_annotated_table(spark, query, name, comment, properties)
    return spark.table(name)
