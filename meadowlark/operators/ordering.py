"""Sorts, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global descending sort: NaN first, NULL last, then ``tie_breakers`` ascending."""
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers])


def limit_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (a preview); the limit is pushed into the scan."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20) -> DataFrame:
    """The ``k`` first rows by ``order``; planned as a per-task top-k merged on one node."""
    return df.orderBy(*order).limit(k)
