"""Merging the small files that many runs of a stream leave in a partitioned table.

The table has a partition for each group (such as a date) and micro-batch. A merge moves a group's rows into the
partition of its newest batch, in three steps:

1. The merged rows are stored beside the table.
2. A plan names the partitions that they replace. Storing it decides the merge.
3. The newest batch's partition is replaced and the others are dropped. Then the plan is marked as done.

A run that stops before step 2 has changed nothing. One that stops within step 3 is finished from its plan, by the
next merge or by :meth:`FileMerger.finish`: doing the step again gives the same table. Until then readers can see rows
of a group twice, so whatever reads or fills the table after a failure calls ``finish`` first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.sinks import drop_partitions, replace_partitions
from meadowlark.workspace import written_once

TARGET_BYTES = 128 * 1024 * 1024
_DAY = "__day"


def stored_files(df: DataFrame, *columns: str) -> DataFrame:
    """One row per file under ``df``: its ``columns`` (the same in all its rows), rows and bytes. Reads footers only."""
    files = df.select(*columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy(*columns, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))


class FileMerger:
    """Merges files of ``table``, partitioned by the date column ``group`` and the number ``batch``. Plans and merged
    rows are kept in the folder ``log``."""

    def __init__(self, spark: SparkSession, table: str, group: str, batch: str, log: str):
        self.spark, self.table, self.group, self.batch, self.log = spark, table, group, batch, log

    def _log(self, name: str, schema: str) -> DataFrame:
        path = f"{self.log}/{name}"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _plans(self) -> DataFrame:
        return self._log("plans", f"run STRING, {_DAY} DATE, batch BIGINT, into BIGINT")

    def _done(self) -> DataFrame:
        return self._log("done", "run STRING")

    def _rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def _same_group(self, other: Column) -> Column:
        return F.col(self.group).eqNullSafe(other)

    def merge(self, last_batch: int, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Merge each group's files of batches up to ``last_batch``, which must all be committed, and report per group
        its rows, files before and after, and bytes after.

        A group gets about one file for each ``target_bytes``. One that a merge has left as it should be isn't touched again.
        """
        self.finish(target_bytes)
        before = written_once(stored_files(self._rows(), self.group, self.batch))
        groups = before.where(F.col(self.batch) <= last_batch).groupBy(F.col(self.group).alias(_DAY)).agg(
            F.count(F.lit(1)).alias("files"), F.count_distinct(self.batch).alias("batches"),
            F.sum("bytes").alias("bytes"), F.max(self.batch).alias("into"))
        due = groups.where((F.col("files") > 1) & ((F.col("batches") > 1) | (F.col("bytes") <= target_bytes))).select(_DAY, "into")
        days = [day for (day,) in due.select(_DAY).collect()]
        if days:
            chosen = F.col(self.group).isin([d for d in days if d is not None])
            chosen = F.coalesce(chosen, F.lit(None in days))
            run = uuid.uuid4().hex
            rows = self._rows().where(chosen & (F.col(self.batch) <= last_batch)).join(due, self._same_group(F.col(_DAY)))
            rows.withColumn(self.batch, F.col("into")).drop(_DAY, "into").hint("rebalance", self.group) \
                .write.partitionBy(self.group, self.batch).parquet(f"{self.log}/rows-{run}")
            parts = before.where(F.col(self.batch) <= last_batch).select(self.group, self.batch).distinct()
            plan = parts.join(due, self._same_group(F.col(_DAY))).select(
                F.lit(run).alias("run"), _DAY, F.col(self.batch).alias("batch"), "into")
            plan.coalesce(1).write.mode("append").parquet(f"{self.log}/plans")
            self.finish(target_bytes)
        earlier = before.groupBy(F.col(self.group).alias(_DAY)).agg(F.count(F.lit(1)).alias("files_before"))
        after = written_once(stored_files(self._rows(), self.group)).groupBy(self.group).agg(
            F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files_after"), F.sum("bytes").alias("bytes_after"))
        return after.join(earlier, self._same_group(F.col(_DAY))).select(
            self.group, "row_count", "files_before", "files_after", "bytes_after")

    def finish(self, target_bytes: int = TARGET_BYTES) -> None:
        """Carry out every merge that is decided but not done."""
        for (run,) in self._plans().select("run").distinct().join(self._done(), "run", "left_anti").collect():
            self._replace(run, target_bytes)
            self.spark.createDataFrame([(run,)], "run STRING").coalesce(1).write.mode("append").parquet(f"{self.log}/done")

    def _replace(self, run: str, target_bytes: int) -> None:
        merged = self.spark.read.schema(self.spark.table(self.table).schema).parquet(f"{self.log}/rows-{run}")
        sizes = stored_files(merged, self.group).groupBy(F.col(self.group).alias(_DAY)).agg(
            F.greatest(F.lit(1), F.floor(F.sum("bytes") / target_bytes)).alias("files"))
        spread = F.pmod(F.xxhash64(*merged.columns), F.col("files"))
        replace_partitions(merged.join(sizes, self._same_group(F.col(_DAY))).repartition(self.group, spread), self.table)
        replaced = self._plans().where((F.col("run") == run) & (F.col("batch") != F.col("into"))).select(
            F.col(_DAY).alias(self.group), F.col("batch").alias(self.batch))
        drop_partitions(self.spark, self.table, replaced.collect())
