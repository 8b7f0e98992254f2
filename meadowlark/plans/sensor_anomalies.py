"""Readings far from what the same sensor showed over the time before, to find faulty sensors and overheating.

A value's baseline is all values of its sensor and measure from ``baseline_seconds`` before it up to it. Time is cut
into slots of just that length, so a baseline is the end of one slot and the start of the next. Figures running
backwards through a slot describe all its ends, and those running forwards all its starts. Each reading joins two of
them, so

* the work grows with the readings, not with readings times baseline length,
* a busy sensor is spread over its slots,
* nothing is ever subtracted from a sum, so one huge value leaves the baselines after it exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.plans.sensors import SENSOR_READINGS_DEDUP_SQL, read_messages, readings_dedup

MEASURES = ["temperature", "humidity"]
#: Share of a value by which rounding may part equal numbers.
ROUNDING = 1e-12


def measured_values(readings: DataFrame) -> DataFrame:
    """One row per reading and measure with a finite value."""
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    return readings.select("sensor_id", "timestamp", each).where(
        "value IS NOT NULL AND NOT isnan(value) AND abs(value) < double('Infinity')")


def _figures(window) -> Column:
    """Number, mean and variance of the values in ``window``."""
    return F.struct(F.count("value").over(window).alias("n"), F.coalesce(F.avg("value").over(window), F.lit(0.0)).alias("mean"),
                    F.coalesce(F.var_pop("value").over(window), F.lit(0.0)).alias("variance"))


def with_baseline(values: DataFrame, baseline_seconds: int) -> DataFrame:
    """``values`` with ``baseline_values``, ``baseline_mean`` and ``baseline_deviation`` (of a sample)."""
    length = baseline_seconds * 1_000_000
    key = ["sensor_id", "measure", "slot"]
    timed = values.withColumn("at", F.unix_micros("timestamp")).withColumn("slot", F.floor(F.col("at") / F.lit(length)))
    slot = Window.partitionBy(*key)
    starts = _figures(slot.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    ends = _figures(slot.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0))
    figures = timed.select(*key, "at", "timestamp", "value", starts.alias("starts"), ends.alias("ends"))
    # Each reading stays where it is, and its slot's end from there on moves to the moment at which it leaves baselines.
    stays = F.struct(F.col("slot"), F.col("at"), F.lit(True).alias("reading"), F.col("timestamp"), F.col("value"),
                     F.col("starts").alias("figures"))
    leaves = F.struct((F.col("slot") + 1).alias("slot"), (F.col("at") + length).alias("at"), F.lit(False).alias("reading"),
                      F.col("timestamp"), F.col("value"), F.col("ends").alias("figures"))
    moments = figures.select("sensor_id", "measure", F.inline(F.array(stays, leaves)))
    later = slot.orderBy(F.desc("at"), "reading").rowsBetween(Window.unboundedPreceding, 0)
    before = F.last(F.when(~F.col("reading"), F.col("figures")), ignorenulls=True).over(later)
    joined = moments.withColumn("before", before).where("reading")
    n0, n1 = F.coalesce("before.n", F.lit(0)), F.col("figures.n")
    m0, m1 = F.coalesce("before.mean", F.lit(0.0)), F.col("figures.mean")
    n = n0 + n1
    squares = F.coalesce("before.variance", F.lit(0.0)) * n0 + F.col("figures.variance") * n1 + (m1 - m0) * (m1 - m0) * n0 * n1 / F.nullif(n, F.lit(0))
    return joined.select(
        "sensor_id", "timestamp", "measure", "value", n.alias("baseline_values"),
        ((m0 * n0 + m1 * n1) / F.nullif(n, F.lit(0))).alias("baseline_mean"),
        F.sqrt(squares / F.nullif(n - 1, F.lit(0))).alias("baseline_deviation"))


def anomalies(readings: DataFrame, baseline_seconds: int = 24 * 3600, least_values: int = 10, limit: float = 3.0) -> DataFrame:
    """Values more than ``limit`` sample deviations from the mean of a baseline of ``least_values`` or more values."""
    known = with_baseline(measured_values(readings), baseline_seconds).where(F.col("baseline_values") >= max(least_values, 2))
    beyond = F.abs(F.col("value") - F.col("baseline_mean")) - limit * F.col("baseline_deviation")
    return known.where(beyond > ROUNDING * F.abs("baseline_mean")).select(
        "sensor_id", "timestamp", "measure", "value", "baseline_values",
        F.round("baseline_mean", 6).alias("baseline_mean"), F.round("baseline_deviation", 6).alias("baseline_deviation"))


def sensor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous values among the deduplicated stored readings."""
    return anomalies(readings_dedup(read_messages(spark, tables_dir)))


SENSOR_ANOMALIES_SQL = f"""
WITH r AS ({SENSOR_READINGS_DEDUP_SQL}),
v AS (SELECT sensor_id, timestamp, 'temperature' AS measure, temperature AS value FROM r
      UNION ALL SELECT sensor_id, timestamp, 'humidity', humidity FROM r),
b AS (SELECT *, count(*) OVER w AS n, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS deviation
      FROM v WHERE isfinite(value)
      WINDOW w AS (PARTITION BY sensor_id, measure ORDER BY epoch_us(timestamp) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))
SELECT sensor_id, timestamp, measure, value, n AS baseline_values, round(mean, 6) AS baseline_mean,
       round(deviation, 6) AS baseline_deviation
FROM b WHERE n >= 10 AND abs(value - mean) > 3 * deviation + 1e-12 * abs(mean)"""
