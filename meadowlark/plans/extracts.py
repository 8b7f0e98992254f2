"""Extract reconciliation: split a new batting extract into rows whose country occurs in the base
extract (once per matching base row) and rows whose country occurs nowhere in it.

The base extract is small and bounded; the planner broadcasts it, so the large new extract
isn't shuffled. Countries are compared exactly; a NULL country never matches, so such
rows are always unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.joins import join_matched_rows, join_unmatched_rows
from meadowlark.operators.ordering import limit_preview
from meadowlark.operators.sinks import table_overwrite
from meadowlark.sources.files import read_csv_inferred
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace

KEY = ["player_country"]


def batting_columns(df: DataFrame) -> DataFrame:
    """Extract rows with their columns typed (ids as BIGINT, counts as INT)."""
    return df.select(
        F.col("player_id").cast("bigint").alias("player_id"),
        F.col("player_name").cast("string").alias("player_name"),
        F.col("player_country").cast("string").alias("player_country"),
        F.col("matches").cast("int").alias("matches"),
        F.col("total_runs").cast("int").alias("total_runs"),
    )


def matched_rows(new: DataFrame, base: DataFrame) -> DataFrame:
    """New-extract rows once per base row of the same country."""
    return join_matched_rows(batting_columns(new), base.select(*KEY), KEY)


def unmatched_rows(new: DataFrame, base: DataFrame) -> DataFrame:
    """New-extract rows whose country occurs in no base row; NULL countries included."""
    return join_unmatched_rows(batting_columns(new), base.select(*KEY), KEY)


def reconcile(new: DataFrame, base: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matched and unmatched rows of the new extract against the base."""
    return matched_rows(new, base), unmatched_rows(new, base)


def reconcile_job(spark: SparkSession, base_csv: str, new_csv: str, database: str) -> DataFrame:
    """Load both CSV extracts (header, inferred types) into tables, store the matched and unmatched
    rows as two tables, and return both with an ``outcome`` column."""
    base_t, new_t = f"{database}.batting_base", f"{database}.batting_new"
    table_overwrite(batting_columns(read_csv_inferred(spark, base_csv)), base_t)
    table_overwrite(batting_columns(read_csv_inferred(spark, new_csv)), new_t)
    matched, unmatched = reconcile(spark.table(new_t), spark.table(base_t))
    table_overwrite(matched, f"{database}.matched_rows")
    table_overwrite(unmatched, f"{database}.unmatched_rows")
    return (
        spark.table(f"{database}.matched_rows").withColumn("outcome", F.lit("matched"))
        .unionByName(spark.table(f"{database}.unmatched_rows").withColumn("outcome", F.lit("unmatched")))
    )


def extract_matched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows of the stored batting extracts."""
    return matched_rows(read_input(spark, tables_dir, "batting_new"), read_input(spark, tables_dir, "batting_base"))


def extract_unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched rows of the stored batting extracts."""
    return unmatched_rows(read_input(spark, tables_dir, "batting_new"), read_input(spark, tables_dir, "batting_base"))


def extract_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Store the base extract as a table and preview ``n`` of its rows."""
    table = new_workspace(spark, "extract_preview").table("batting_base")
    table_overwrite(batting_columns(read_input(spark, tables_dir, "batting_base")), table)
    return limit_preview(spark.table(table), n)


EXTRACT_MATCHED_ROWS_SQL = """
SELECT n.player_id, n.player_name, n.player_country, n.matches, n.total_runs
FROM batting_new n JOIN batting_base b ON n.player_country = b.player_country"""

EXTRACT_UNMATCHED_ROWS_SQL = """
SELECT n.player_id, n.player_name, n.player_country, n.matches, n.total_runs
FROM batting_new n
WHERE NOT EXISTS (SELECT 1 FROM batting_base b WHERE b.player_country = n.player_country)"""

RECONCILE_EXTRACTS_SQL = f"""
SELECT *, 'matched' AS outcome FROM ({EXTRACT_MATCHED_ROWS_SQL})
UNION ALL
SELECT *, 'unmatched' AS outcome FROM ({EXTRACT_UNMATCHED_ROWS_SQL})"""
