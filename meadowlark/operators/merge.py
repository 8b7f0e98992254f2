"""Upserts and column merges expressed as joins, for table formats without ``MERGE INTO``.

Both return the merged relation; writing it back is the caller's step (see
:func:`meadowlark.operators.sinks.replace_path_table`), because Spark cannot overwrite a table it is
reading in the same job. NULL keys never match, so a source row with a NULL key is always inserted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHED = "__matched"


class AmbiguousMergeError(ValueError):
    """Several source rows match the same target row."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`AmbiguousMergeError` if two source rows share a non-NULL key.

    A target row can match several source rows only if two source rows share a key, so the check
    runs on the (small) source alone.
    """
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    dupes = source.where(non_null).groupBy(*keys).count().where(F.col("count") > 1)
    if dupes.limit(1).count() > 0:
        raise AmbiguousMergeError(f"several source rows share a merge key {list(keys)}")


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches a source key are replaced by the source row; source rows with
    new keys are inserted; untouched target rows stay; nothing is deleted."""
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Mapping[str, str], insert: Mapping[str, str],
                  check_unique: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    On a match, target column ``t`` takes source column ``update[t]`` (even a NULL). A source row
    matching no target row is inserted with target columns ``insert`` taken from the source and
    every other target column NULL. ``source`` must already carry the target's key types.
    """
    if check_unique:
        # Repeated changes are only ambiguous where they meet a target row.
        assert_unique_keys(source.join(target, list(keys), "left_semi"), keys)
    payload = sorted((set(update.values()) | set(insert.values())) - set(keys))
    src = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in payload], F.lit(True).alias(_MATCHED))
    joined = target.join(src, list(keys), "left")
    matched = F.coalesce(F.col(_MATCHED), F.lit(False))

    def source_value(column: str):
        return F.col(column) if column in keys else F.col(f"__s_{column}")

    merged = joined.select(*[
        F.when(matched, source_value(update[c])).otherwise(F.col(c)).alias(c) if c in update else F.col(c)
        for c in target.columns
    ])
    # Keys that matched at least one target row; the anti join below then runs on small inputs only.
    matched_keys = joined.where(matched).select(*keys).distinct()
    inserts = source.join(matched_keys, list(keys), "left_anti").select(
        *[F.col(src_col).alias(tgt_col) for tgt_col, src_col in insert.items()]
    )
    return merged.unionByName(inserts, allowMissingColumns=True).select(*target.columns)
