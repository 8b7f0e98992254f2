"""Erasing the rows of given keys from stored tables, files included.

An erasure takes three steps:

1. For every partition that holds such rows, those that stay are stored beside the tables.
2. A plan names the tables. Storing it decides the erasure.
3. The partitions are replaced, those without rows are dropped, and the plan is marked as done.

A run that stops before step 2 has changed nothing. One that stops within step 3 is finished by
:meth:`RowEraser.finish`, which gives the same tables however often it is repeated. So whatever fills the tables calls
it first. Nothing may fill them while rows are erased.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.sinks import drop_partitions, replace_partitions
from meadowlark.sources.files import folders_listed_together
from meadowlark.workspace import written_once

_PLAN, _DONE = "run STRING, table STRING", "run STRING"


def _within(column: str, values: set) -> Column:
    """Whether ``column`` has one of ``values``, NULL included. On a partition column it prunes the scan."""
    known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known


class RowEraser:
    """Erases rows by the text column ``key``. Plans and the rows that stay are kept in the folder ``log``.

    ``settle`` is called after partitions were replaced. There a stream that reads one of the tables can pass over the
    new files, whose rows it has had already.
    """

    def __init__(self, spark: SparkSession, key: str, log: str, settle: Callable[[], object] = lambda: None):
        self.spark, self.key, self.log, self.settle = spark, key, log, settle

    def _logged(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.log}/{name}")
        except AnalysisException:  # nothing was erased yet
            return self.spark.createDataFrame([], schema)

    def _folder(self, run: str, table: str, what: str) -> str:
        return f"{self.log}/{run}/{table.split('.')[-1]}/{what}"

    def _partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(table) if c.isPartition]

    def erase(self, tables: Sequence[str], keys: Iterable[str]) -> DataFrame:
        """Erase every row of ``tables`` whose key is one of ``keys``, compared exactly, and report per table its rows
        before, those removed and those left. A NULL key is never erased; a key given twice counts once."""
        self.finish()
        run = uuid.uuid4().hex
        wanted = self.spark.createDataFrame([(k,) for k in sorted({k for k in keys if k is not None})], f"`{self.key}` STRING")
        with folders_listed_together(self.spark):
            counts = [self._store_rest(run, table, wanted) for table in tables]
        self.spark.createDataFrame([(run, t) for t in tables], _PLAN).coalesce(1).write.mode("append").parquet(f"{self.log}/plans")
        self.finish()
        return reduce(DataFrame.union, counts)

    def _store_rest(self, run: str, table: str, wanted: DataFrame) -> DataFrame:
        """Store what stays of the partitions that hold ``wanted`` keys; return the report on ``table``."""
        self.spark.catalog.refreshTable(table)
        rows, parts = self.spark.table(table), self._partition_columns(table)
        marked = rows.select(self.key, *parts).join(wanted.withColumn("__wanted", F.lit(True)), self.key, "left")
        counts = written_once(marked.groupBy(*parts).agg(
            F.count(F.lit(1)).alias("__rows"), F.count("__wanted").alias("__removed")))
        touched = counts.where("__removed > 0")
        touched.write.parquet(self._folder(run, table, "partitions"))
        found = touched.select(*parts).collect()
        if found:
            for column in parts:
                rows = rows.where(_within(column, {row[column] for row in found}))
            if parts:
                held = touched.select(*[F.col(c).alias(f"__{c}") for c in parts])
                same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in parts])
                rows = rows.join(held, same, "left_semi")
            rows.join(wanted, self.key, "left_anti").write.parquet(self._folder(run, table, "rows"))
        before, removed = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("__rows", "__removed"))
        return counts.agg(before.alias("rows_before"), removed.alias("rows_removed")).select(
            F.lit(table.split(".")[-1]).alias("table_name"), "rows_before", "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"))

    def finish(self) -> None:
        """Carry out every erasure that is decided but not done."""
        plans: dict[str, list[str]] = {}
        for run, table in self._logged("plans", _PLAN).join(self._logged("done", _DONE), "run", "left_anti").collect():
            plans.setdefault(run, []).append(table)
        for run, tables in plans.items():
            with folders_listed_together(self.spark):
                replaced = [self._replace(run, table) for table in tables]
            if any(replaced):
                self.settle()
            self.spark.createDataFrame([(run,)], _DONE).coalesce(1).write.mode("append").parquet(f"{self.log}/done")

    def _replace(self, run: str, table: str) -> bool:
        """Put the rows that stay in place of the partitions they are from; tell whether there were any to replace."""
        touched = self.spark.read.parquet(self._folder(run, table, "partitions"))
        if touched.isEmpty():
            return False
        parts, target = self._partition_columns(table), self.spark.table(table)
        rest = self.spark.read.schema(target.schema).parquet(self._folder(run, table, "rows"))
        if parts:
            replace_partitions(rest.hint("rebalance", *parts), table)
            drop_partitions(self.spark, table, touched.where("__rows = __removed").select(*parts).collect())
        else:
            rest.select(*target.columns).write.insertInto(table, overwrite=True)
        self.spark.catalog.refreshTable(table)
        return True
