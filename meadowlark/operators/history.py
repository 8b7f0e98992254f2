"""Versions over ordered loads: what changed from one stored load to the next, and for how long it held.

Two ways to look at loads that arrive in order:

* :func:`changed_versions` keeps a state where it differs from the one before, and :func:`with_validity`
  gives each version the time at which the next one replaced it.
* :func:`beside_previous_load` puts an entry's figures in a load beside those in the load before, also where
  only one of them has the entry. It needs one aggregation and no self-join, and NULL is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_versions(states: DataFrame, keys: Sequence[str], values: Sequence[str], order: str) -> DataFrame:
    """The rows of ``states`` that begin a version: the first of a key by ``order``, and each one whose
    ``values`` differ from the row before (NULL equals NULL). ``states`` has one row per key and ``order``."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*keys).orderBy(order))
    return states.withColumn("__before", before).where(
        F.col("__before").isNull() | ~F.struct(*values).eqNullSafe(F.col("__before"))).drop("__before")


def with_validity(versions: DataFrame, keys: Sequence[str], order: str, start: str = "valid_from",
                  end: str = "valid_to") -> DataFrame:
    """``versions`` with the ``start`` of the key's next version as ``end``; NULL for the latest."""
    return versions.withColumn(end, F.lead(start).over(Window.partitionBy(*keys).orderBy(order)))


def load_times(loads: DataFrame, load: str = "load_no", time: str = "loaded_at") -> DataFrame:
    """One row per load: its earliest ``time`` and the number of the load that follows it (``next_load``)."""
    times = loads.groupBy(load).agg(F.min(time).alias(time))
    return times.withColumn("next_load", F.lead(load).over(Window.orderBy(load)))  # a row for each load, no more


def beside_previous_load(entries: DataFrame, times: DataFrame, keys: Sequence[str], figures: Sequence[str],
                         load: str = "load_no") -> DataFrame:
    """``keys``, ``load``, and ``now`` and ``before``: structs of ``figures`` in this load and the one before it.

    ``entries`` has one row per load and key; ``times`` comes from :func:`load_times`. A struct is NULL where
    that load lacks the entry. The first load is compared with nothing.
    """
    held = F.struct(*figures)
    nothing = F.lit(None).cast(entries.select(held.alias("f")).schema["f"].dataType)
    sides = F.array(F.struct(F.col(load).alias("at"), held.alias("now"), nothing.alias("before")),
                    F.struct(F.col("next_load").alias("at"), nothing.alias("now"), held.alias("before")))
    turned = entries.join(times.select(load, "next_load"), load).select(*keys, F.explode(sides).alias("s"))
    return (turned.where("s.at IS NOT NULL").groupBy(*keys, F.col("s.at").alias(load))
            .agg(F.first("s.now", ignorenulls=True).alias("now"), F.first("s.before", ignorenulls=True).alias("before")))
