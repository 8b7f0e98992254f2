"""Named quality rules: keep rows that pass, count what was dropped, quarantine the rest.

A rule that evaluates to NULL counts as a violation. Counts come from ``observe``: they are
collected while the data is written, in batch and in streaming micro-batches, with no extra pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _passes(rule: Column | str) -> Column:
    expr = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(expr, F.lit(False))


def rule_metrics(rules: Mapping[str, Column | str]) -> list[Column]:
    """Aggregates counting rows kept and rows dropped by each rule (``<rule>_kept``/``<rule>_dropped``)."""
    metrics = []
    for name, rule in rules.items():
        ok = _passes(rule)
        metrics.append(F.count_if(ok).alias(f"{name}_kept"))
        metrics.append(F.count_if(~ok).alias(f"{name}_dropped"))
    return metrics


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column | str],
                   observation: Observation | str | None = None) -> DataFrame:
    """Rows passing every rule. When ``observation`` is given, per-rule kept/dropped counts are
    observed on the input (an ``Observation`` in batch, a metric name in streaming)."""
    if observation is not None:
        df = df.observe(observation, *rule_metrics(rules))
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & _passes(rule)
    return df.where(keep)


def violations(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Rows failing at least one rule, for a quarantine table."""
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & _passes(rule)
    return df.where(~keep)


def rule_counts(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """One row per rule: ``rule``, ``kept_rows``, ``dropped_rows``, computed in one aggregate pass."""
    totals = df.agg(*rule_metrics(rules))
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}_kept").alias("kept_rows"),
                 F.col(f"{name}_dropped").alias("dropped_rows"))
        for name in rules
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
