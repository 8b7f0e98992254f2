"""Row numbering and one-row-per-key selection that survive a hot key.

A single key may hold a large share of all rows (NULL keys form one group too). A plain
``row_number()`` window puts such a group in one task, so:

* :func:`dedup_by_key` keeps one whole row per key with an aggregate (``min`` of a struct),
  whose map-side partial step reduces a hot key to one row per task before the shuffle.
* :func:`row_number_by_key` leaves only keys with few rows to such a window. It sorts the rows of the others
  into ranges, so that a hot key spans several of them, numbers them within each range and shifts them by the
  key's rows in the ranges before. Only the ranges' totals are combined per key.

Two plan-shaping helpers used with them live here too: :func:`evaluate_once` keeps an expensive
derived column from being recomputed in pushed-down filters, and :func:`spread_small_input`
spreads an input with fewer splits than cores before CPU-heavy per-row work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meadowlark.workspace import written_once

_KEY = "__key"
_RANGE = "__range"
_COPIES = "__copies"
_END = "__end"
_ROWS = "__rows"
_OFFSET = "__offset"
_FIRST = "__first"
_CHUNK = "__chunk"
_PICK = "__pick"

#: Most key groups that :func:`row_number_by_key` spreads over tasks; their keys go to every executor.
LARGE_GROUPS = 10_000


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def row_number_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = (),
                      alias: str = "row_num", chunk_rows: int = 1_000_000, large_rows: int = 100_000) -> DataFrame:
    """Number the rows of each key group 1..n, by ``order`` and then by the remaining columns. NULL keys form
    one group.

    Groups of up to ``large_rows`` rows are numbered where one shuffle by key brings them together. Only larger ones go
    through :func:`_numbered_in_ranges`, which spreads them over tasks but shuffles them several times. To find
    them, ``df`` is read once more for its keys.
    """
    by = [*_cols(order), *[F.col(c) for c in df.columns if c not in keys]] or _cols(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_ROWS)).where(F.col(_ROWS) > large_rows)
    # Any further group has less than one in LARGE_GROUPS of all rows.
    large = written_once(sizes.orderBy(F.desc(_ROWS)).limit(LARGE_GROUPS).select(*keys))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*by))
    if large.isEmpty():
        return df.withColumn(alias, number)
    is_large = reduce(and_, [df[k].eqNullSafe(large[k]) for k in keys])
    others = df.join(F.broadcast(large), is_large, "left_anti").withColumn(alias, number)
    return others.unionByName(_numbered_in_ranges(df.join(F.broadcast(large), is_large, "left_semi"), keys, by, alias, chunk_rows))


def _numbered_in_ranges(df: DataFrame, keys: Sequence[str], by: Sequence[Column], alias: str, chunk_rows: int) -> DataFrame:
    """Number the rows of each key group 1..n by ``by``, with a large group shared by many tasks.

    1. Identical rows collapse into one row with a multiplicity (map-side, so a hot run of copies
       costs nothing to shuffle).
    2. Distinct rows are sorted into ranges over key and order, written once, and numbered per key and range.
    3. A key's totals, at most one for each range, give each range its offset.
    4. Each distinct row expands back into its copies; runs longer than ``chunk_rows`` are cut
       into chunks spread over tasks before rows are generated.
    """
    columns = df.columns
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COPIES))
    placed = running_total(distinct, keys, by, _COPIES, _END).withColumn(_FIRST, F.col(_END) - F.col(_COPIES) + 1)
    chunked = placed.withColumn(_CHUNK, F.explode(F.sequence(F.lit(0), F.floor((F.col(_COPIES) - 1) / chunk_rows))))
    spread = chunked.repartition(F.col(_CHUNK), *[F.col(c) for c in columns])
    low = F.col(_FIRST) + F.col(_CHUNK) * chunk_rows
    high = F.least(F.col(_FIRST) + F.col(_COPIES) - 1, low + chunk_rows - 1)
    numbered = spread.select(*columns, F.explode(F.sequence(low, high)).alias(alias))
    return numbered.withColumn(alias, F.col(alias).cast("int"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], column: str, alias: str) -> DataFrame:
    """``df`` with the sum of ``column`` over the key's rows up to each one by ``order``, which tells a key's rows
    apart. Rows are sorted into ranges that are summed on their own, so a hot key is shared by many tasks."""
    by = _cols(order)
    keyed = df.withColumn(_KEY, F.struct(*keys)).repartitionByRange(_KEY, *by).withColumn(_RANGE, F.spark_partition_id())
    ranged = written_once(keyed)
    within = Window.partitionBy(_KEY, _RANGE).orderBy(*by).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(_KEY).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(_KEY, _RANGE).agg(F.sum(column).alias(_ROWS))
    offsets = totals.select(_KEY, _RANGE, F.coalesce(F.sum(_ROWS).over(before), F.lit(0)).alias(_OFFSET))
    return ranged.withColumn(alias, F.sum(column).over(within)).join(offsets, [_KEY, _RANGE]).select(
        *df.columns, (F.col(_OFFSET) + F.col(alias)).alias(alias))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()) -> DataFrame:
    """One whole row per key; NULL keys form one group.

    The kept row is the smallest by ``order`` and then by the remaining columns (NULL first), so the
    choice is deterministic and never mixes values of different rows.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    pick = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.min(pick).alias(_PICK)).select(
        *keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in others]
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the largest by ``order`` and then by the remaining columns."""
    others = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    pick = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.max(pick).alias(_PICK)).select(
        *keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in others]
    )


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed once before any later filter or projection.

    Catalyst pushes a filter on a derived column below the projection that derives it by copying
    the expression into the filter, so an expensive expression (such as parsing JSON) runs twice.
    A generator is a barrier to that rewrite: the one-row ``inline`` here costs a struct per row
    and lets filters and projections above it read the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when it arrives in fewer partitions than the cluster has cores.

    For CPU-heavy per-row work (JSON parsing) on an input stored as a few large row groups. A
    large input already has at least as many splits as cores and is returned unchanged, so the
    extra shuffle only ever moves a small input.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext (Spark Connect) leave the input as is
        return df
    splits = _partition_count(df)
    if splits is None or splits >= cores:
        return df
    # Hashing whole rows spreads evenly and, unlike round-robin, needs no sort to stay deterministic.
    return df.repartition(cores, *[F.col(f"`{c}`") for c in df.columns])


def _partition_count(df: DataFrame) -> int | None:
    """Number of partitions the plan produces (planned, not run); None where the session does not
    expose it (Spark Connect)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None
