"""Equi-joins. NULL keys never match.

The planner picks the strategy from the sides' sizes: a small dimension is broadcast under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution still turns a shuffled join into a broadcast
when a side comes out small, or splits its skewed partitions when not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_inner(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unhinted inner join on shared columns, each key output once; the planner picks the strategy."""
    return left.join(right, list(keys), "inner")


def join_sql_hint(fact: DataFrame, dim: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """SQL-style ``ON`` join with a broadcast hint on ``dim``, adding ``columns`` of ``dim`` to each fact row.

    The hint overrides every size limit: use it only for a ``dim`` whose size doesn't grow with the data.
    """
    f, d = fact.alias("f"), dim.hint("broadcast").alias("d")
    condition = [F.col(f"f.{k}") == F.col(f"d.{k}") for k in keys]
    return f.join(d, condition, "inner").select("f.*", *[F.col(f"d.{c}") for c in columns])


def join_matched_rows(new: DataFrame, base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each ``new`` row once per matching ``base`` row, with only ``new``'s columns (not a semi join)."""
    return new.join(base.select(*keys), list(keys), "inner").select(*new.columns)


def join_unmatched_rows(new: DataFrame, base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``new`` rows whose key equals no ``base`` key; rows with a NULL key are always kept."""
    return new.join(base.select(*keys), list(keys), "left_anti").select(*new.columns)


def join_left_composite(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on several keys; unmatched fact rows get NULL dimension attributes."""
    return fact.join(dim, list(keys), "left")
