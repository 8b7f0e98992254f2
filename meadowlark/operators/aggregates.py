"""Grouped aggregates. All are hash or sort aggregates with a map-side partial step, so a hot key
is collapsed inside each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_sum(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Sum of ``column`` per key; NULLs are skipped and an all-NULL group totals NULL; NaN propagates."""
    return df.groupBy(*keys).agg(F.sum(column).alias(alias or f"sum_{column}"))


def grouped_measures(df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]) -> DataFrame:
    """Several named aggregate expressions per key."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n`` rows and ``has_data`` (n > 0); an empty input still gives one row."""
    return df.agg(F.count(F.lit(1)).alias("n")).select("n", (F.col("n") > 0).alias("has_data"))


def value_counts(df: DataFrame, column: str, alias: str = "rows") -> DataFrame:
    """Rows per distinct value of ``column``, compared exactly; NULL forms its own row."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(alias))


def repeated_keys(df: DataFrame, keys: Sequence[str], distinct_of: Sequence[str],
                  rows_alias: str, distinct_alias: str, null_safe: bool = True) -> DataFrame:
    """Keys occurring in two or more rows, with their row count and the number of distinct
    ``distinct_of`` tuples among them. With ``null_safe`` NULL equals NULL inside a tuple;
    otherwise a tuple with a NULL is not counted (SQL ``COUNT(DISTINCT ...)``)."""
    cols = [F.col(c) for c in distinct_of]
    tuple_col = [F.struct(*cols)] if null_safe else cols
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(rows_alias), F.count_distinct(*tuple_col).alias(distinct_alias))
        .where(F.col(rows_alias) >= 2)
    )


def key_tests(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Two rows on the key of table ``name``: ``not_null`` counts the rows that lack a key column, ``unique`` the
    complete key values that several rows hold. A test without failures, as on an empty table, is passed.

    One aggregation per key value serves both tests.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    values = df.select(*keys, complete.alias("__complete")).groupBy(*keys, "__complete").agg(F.count(F.lit(1)).alias("__rows"))
    missing = F.coalesce(F.sum(F.when(~F.col("__complete"), F.col("__rows"))), F.lit(0))
    repeated = F.count_if(F.col("__complete") & (F.col("__rows") > 1))
    tests = F.array(F.struct(F.lit("not_null").alias("test"), missing.alias("failures")),
                    F.struct(F.lit("unique").alias("test"), repeated.alias("failures")))
    return values.agg(tests.alias("tests")).select(F.inline("tests")).select(
        F.lit(name).alias("table_name"), "test", "failures", (F.col("failures") == 0).alias("passed"))
