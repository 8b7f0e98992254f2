"""Table readers: input tables in a folder, catalog tables and literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meadowlark.workspace import table_path


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, name: str, refresh: bool = False) -> DataFrame:
    """A catalog table by (qualified) name; ``refresh`` drops cached file listings first."""
    if refresh:
        spark.catalog.refreshTable(name)
    return spark.table(name)


def inline_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small relation from literal rows, such as a change set typed by a DDL schema."""
    return spark.createDataFrame(list(rows), schema)
