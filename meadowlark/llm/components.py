"""Connected components of links between ids, by repeated minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadowlark.llm.inputs import saved


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are linked to its least neighbour.

    The least neighbour comes from an aggregate, and the links that meet it again in a join may all belong
    to one node: adaptive execution splits that side.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    below = larger.groupBy("a").agg(F.min("b").alias("m"))
    moved = larger.join(below, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(below.select("a", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (``a``, ``b``): the smallest id it reaches.

    The number of rounds grows with the logarithm of the longest chain. Each round is written to the shared
    checkpoint folder. Links of an id to itself say nothing and are left out; no links give no rows.
    """
    links = saved(links.where("a != b").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).distinct())
    state, before = _state(links), None
    while state != before:
        links = saved(_stars(links))
        state, before = _state(links), state
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
