"""Sensor readings from a message topic: decode, quarantine, dedup, latest reading, daily stats.

Each message carries a JSON payload ``{sensor_id, temperature, humidity, timestamp}``. Decoding is
type-strict (:mod:`meadowlark.functions.json`): a missing, null or wrongly typed field gives NULL
and the other fields still decode; a payload that is not one complete JSON object gives NULL in
all four. Producer retries publish the same reading again under a new offset; they collapse in
:func:`readings_dedup`, which keeps the earliest-published copy.

Per-key selections (dedup, latest) are aggregates of ``min``/``max`` over a struct whose leading
fields are the ordering, so a sensor sending a large share of all messages is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.functions.json import is_json_object, parse_payload, typed_field
from meadowlark.functions.time import utc_date
from meadowlark.operators.sinks import table_overwrite
from meadowlark.operators.windows import dedup_by_key, evaluate_once, latest_by_key, spread_small_input
from meadowlark.sources.tables import read_input
from meadowlark.streaming.messages import decode_messages, stream_json_messages
from meadowlark.workspace import new_workspace

READING_FIELDS = {"sensor_id": "string", "temperature": "double", "humidity": "double", "timestamp": "timestamp"}
POSITION = ["topic", "kafka_partition", "msg_offset"]


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = tuple(POSITION)) -> DataFrame:
    """Typed readings decoded from ``payload``, with the ``keep`` columns of each message."""
    return evaluate_once(decode_messages(messages, READING_FIELDS, value_col="payload", keep=keep))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic table, spread over all cores if it arrives in fewer splits than that."""
    return spread_small_input(read_input(spark, tables_dir, "sensor_messages"))


def complete_readings(messages: DataFrame) -> DataFrame:
    """Decoded readings with a sensor id and a reading time."""
    decoded = decode_readings(messages, keep=(*POSITION, "published_at"))
    return decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())


def bad_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose decoding leaves any field NULL: ``malformed`` when the payload is not one
    JSON object (NULL payloads included), else ``incomplete``."""
    parsed = evaluate_once(messages.select(*POSITION, "msg_key", "payload", parse_payload(F.col("payload")).alias("__v")))
    decoded = evaluate_once(parsed.select(
        *POSITION, "msg_key", "payload", is_json_object(F.col("__v")).alias("__object"),
        *[typed_field(F.col("__v"), name, kind).alias(name) for name, kind in READING_FIELDS.items()],
    ))
    any_null = F.lit(False)
    for name in READING_FIELDS:
        any_null = any_null | F.col(name).isNull()
    reason = F.when(F.col("__object"), "incomplete").otherwise("malformed")
    return decoded.where(any_null).select(*POSITION, "msg_key", "payload", reason.alias("reason"))


def readings_dedup(messages: DataFrame) -> DataFrame:
    """One reading per (sensor_id, timestamp), from its earliest-published message."""
    readings = complete_readings(messages).select("sensor_id", "timestamp", "published_at", *POSITION,
                                                  "temperature", "humidity")
    return dedup_by_key(readings, ["sensor_id", "timestamp"]).select("sensor_id", "timestamp", "temperature", "humidity")


def latest_readings(messages: DataFrame) -> DataFrame:
    """The reading with the greatest timestamp per sensor (late messages included); ties go to the
    latest published message, then the largest topic position."""
    readings = complete_readings(messages).select("sensor_id", "timestamp", "published_at", *POSITION,
                                                  "temperature", "humidity")
    latest = latest_by_key(readings, ["sensor_id"], order=[])
    return latest.select("sensor_id", "timestamp", "temperature", "humidity")


def daily_stats(dedup: DataFrame) -> DataFrame:
    """Per sensor and UTC reading date: readings, temperature mean/min/max and mean humidity."""
    return dedup.groupBy("sensor_id", utc_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


def late_readings(messages: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Per sensor and UTC reading date: messages published more than ``threshold_seconds`` after
    their reading time, and the largest such delay in seconds. Sizes the lateness a stream of
    these readings must accept."""
    readings = complete_readings(messages)
    delay = (F.unix_micros("published_at") - F.unix_micros("timestamp")) / 1_000_000
    late = readings.select("sensor_id", utc_date("timestamp").alias("reading_date"), delay.alias("delay_seconds")) \
        .where(F.col("delay_seconds") > threshold_seconds)
    return late.groupBy("sensor_id", "reading_date").agg(
        F.count(F.lit(1)).alias("late_readings"), F.max("delay_seconds").alias("max_delay_seconds"))


def outages(messages: DataFrame, silence_seconds: float = 6 * 3600) -> DataFrame:
    """Periods of more than ``silence_seconds`` without a reading of a sensor; the last one is open
    (``silent_to`` NULL) where the sensor had fallen silent before the newest reading of all sensors.

    Time is cut into slots of just that length. Readings in one slot can't be too far apart, so a slot
    keeps only its first and last one, and gaps lie between neighbouring slots. The slots of a busy sensor are
    reduced inside every task; copies of a reading change nothing.
    """
    longest = int(silence_seconds * 1_000_000)
    at = F.unix_micros("timestamp")
    slots = complete_readings(messages).groupBy("sensor_id", F.floor(at / F.lit(longest)).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    newest = slots.agg(F.max("last")).scalar()
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("slot"))
    gaps = slots.select("sensor_id", "last", following.alias("next"), newest.alias("newest"))
    silent = F.coalesce("next", "newest") - F.col("last")
    return gaps.where(silent > longest).select(
        "sensor_id", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_to"),
        (silent / 1_000_000).alias("silent_seconds"))


def ingest_readings(spark: SparkSession, records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land a stream of topic records (``value`` holding the JSON payload) in a typed silver table."""
    return stream_json_messages(
        spark, records, READING_FIELDS, table, checkpoint,
        comment="Sensor readings decoded from the telemetry topic", properties={"quality": "silver"},
    )


# Jobs over the stored topic table -------------------------------------------------------------


def sensor_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message decoded, with its topic position."""
    return decode_readings(read_messages(spark, tables_dir))


def sensor_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write undecodable messages to a quarantine table and return them."""
    table = new_workspace(spark, "sensor_quarantine").table("sensor_quarantine")
    table_overwrite(bad_payloads(read_messages(spark, tables_dir)), table)
    return spark.table(table)


def sensor_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per sensor and reading time from the stored messages."""
    return readings_dedup(read_messages(spark, tables_dir))


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every sensor from the stored messages."""
    return latest_readings(read_messages(spark, tables_dir))


def sensor_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings per sensor and day from the stored messages."""
    return late_readings(read_messages(spark, tables_dir))


def sensor_outages(spark: SparkSession, tables_dir: str, silence_seconds: float = 6 * 3600) -> DataFrame:
    """Silent periods of every sensor in the stored messages."""
    return outages(read_messages(spark, tables_dir), silence_seconds)


def sensor_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per sensor over the deduplicated stored readings."""
    return daily_stats(readings_dedup(read_messages(spark, tables_dir)))


_DECODED = """
  WITH v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM sensor_messages),
  o AS (SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS po FROM v)
  SELECT topic, kafka_partition, msg_offset, msg_key, payload, published_at,
         po IS NOT NULL AS is_object,
         CASE WHEN json_type(po, '$.sensor_id') = 'VARCHAR' THEN po ->> '$.sensor_id' END AS sensor_id,
         CASE WHEN json_type(po, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(po ->> '$.temperature' AS DOUBLE) END AS temperature,
         CASE WHEN json_type(po, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(po ->> '$.humidity' AS DOUBLE) END AS humidity,
         CASE WHEN json_type(po, '$.timestamp') = 'VARCHAR'
              THEN TRY_CAST(po ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
  FROM o"""

SENSOR_DECODE_SQL = f"""
SELECT topic, kafka_partition, msg_offset, sensor_id, temperature, humidity, timestamp FROM ({_DECODED})"""

SENSOR_BAD_PAYLOADS_SQL = f"""
SELECT topic, kafka_partition, msg_offset, msg_key, payload,
       CASE WHEN is_object THEN 'incomplete' ELSE 'malformed' END AS reason
FROM ({_DECODED})
WHERE sensor_id IS NULL OR temperature IS NULL OR humidity IS NULL OR timestamp IS NULL"""

_DEDUP = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp
                                 ORDER BY published_at, topic, kafka_partition, msg_offset) AS rn
    FROM ({_DECODED}) WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1"""

SENSOR_READINGS_DEDUP_SQL = f"SELECT sensor_id, timestamp, temperature, humidity FROM ({_DEDUP})"

SENSOR_LATEST_READING_SQL = f"""
SELECT sensor_id, timestamp, temperature, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
                               ORDER BY timestamp DESC, published_at DESC, topic DESC,
                                        kafka_partition DESC, msg_offset DESC) AS rn
  FROM ({_DECODED}) WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1"""

SENSOR_DAILY_STATS_SQL = f"""
SELECT sensor_id, CAST(timezone('UTC', timestamp) AS DATE) AS reading_date, COUNT(*) AS readings,
       AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature, AVG(humidity) AS avg_humidity
FROM ({_DEDUP}) GROUP BY 1, 2"""

SENSOR_OUTAGES_SQL = f"""
SELECT sensor_id, timestamp AS silent_from, silent_to,
       (epoch_us(coalesce(silent_to, newest)) - epoch_us(timestamp)) / 1000000.0 AS silent_seconds
FROM (SELECT sensor_id, timestamp, lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS silent_to,
             max(timestamp) OVER () AS newest FROM ({_DEDUP}))
WHERE epoch_us(coalesce(silent_to, newest)) - epoch_us(timestamp) > 21600000000"""

SENSOR_LATE_READINGS_SQL = f"""
SELECT sensor_id, CAST(timezone('UTC', timestamp) AS DATE) AS reading_date, COUNT(*) AS late_readings,
       MAX(delay_seconds) AS max_delay_seconds
FROM (SELECT *, (epoch_us(published_at) - epoch_us(timestamp)) / 1000000.0 AS delay_seconds
      FROM ({_DECODED}) WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE delay_seconds > 600
GROUP BY 1, 2"""
