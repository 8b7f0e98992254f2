"""Sensor decoding, quarantine, dedup, latest readings and daily statistics."""

from __future__ import annotations

import datetime as dt

import pytest

from meadowlark.plans import sensors as Z
from meadowlark.sources.topics import read_topic_dump
from meadowlark.workspace import new_workspace
from tests.oracle import assert_same_rows


@pytest.fixture(params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (Z.sensor_decode, Z.SENSOR_DECODE_SQL),
    (Z.sensor_bad_payloads, Z.SENSOR_BAD_PAYLOADS_SQL),
    (Z.sensor_readings_dedup, Z.SENSOR_READINGS_DEDUP_SQL),
    (Z.sensor_latest_reading, Z.SENSOR_LATEST_READING_SQL),
    (Z.sensor_daily_stats, Z.SENSOR_DAILY_STATS_SQL),
])
def test_against_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def _messages(spark, payloads):
    rows = [("t", 0, i, "k", p, dt.datetime(2026, 3, 1, 0, 0, i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_key STRING, "
                                       "payload STRING, published_at TIMESTAMP")


def test_type_strict_decoding(spark):
    # Made-up payloads covering each decoding rule.
    payloads = [
        '{"sensor_id":"s1","temperature":18.5,"humidity":40,"timestamp":"2026-03-01T00:00:01Z"}',
        '{"sensor_id":"s1","temperature":"18.5","humidity":40,"timestamp":"2026-03-01T00:00:01Z"}',
        '{"sensor_id":7,"temperature":1e1,"timestamp":"2026-03-01T00:00:01.5Z","diag":"x"}',
        '{"sensor_id":"s2","temperature":null,',
        '[1, 2]',
        None,
        '{}',
    ]
    decoded = Z.decode_readings(_messages(spark, payloads)).orderBy("msg_offset").collect()
    assert (decoded[0].sensor_id, decoded[0].temperature, decoded[0].humidity) == ("s1", 18.5, 40.0)
    assert decoded[1].temperature is None and decoded[1].humidity == 40.0
    assert decoded[2].sensor_id is None and decoded[2].temperature == 10.0 and decoded[2].humidity is None
    for row in decoded[3:]:
        assert (row.sensor_id, row.temperature, row.humidity, row.timestamp) == (None, None, None, None)
    reasons = {r.msg_offset: r.reason for r in Z.bad_payloads(_messages(spark, payloads)).collect()}
    assert reasons == {1: "incomplete", 2: "incomplete", 3: "malformed", 4: "malformed", 5: "malformed", 6: "incomplete"}


def test_stream_ingest_restart_adds_nothing(spark, sf):
    ws = new_workspace(spark, "sensor_stream_test")
    from meadowlark.sources.tables import read_input
    from pyspark.sql import functions as F
    records = read_input(spark, sf, "sensor_messages").select(
        "topic", F.col("kafka_partition").alias("partition"), F.col("msg_offset").alias("offset"),
        F.col("msg_key").alias("key"), F.col("payload").alias("value"), F.col("published_at").alias("timestamp"))
    records.where("partition = 0").write.parquet(ws.path("topic", "a"))
    first = Z.ingest_readings(spark, read_topic_dump(spark, ws.path("topic", "*")), ws.table("readings"), ws.path("cp")).count()
    records.where("partition <> 0").write.parquet(ws.path("topic", "b"))
    second = Z.ingest_readings(spark, read_topic_dump(spark, ws.path("topic", "*")), ws.table("readings"), ws.path("cp")).count()
    again = Z.ingest_readings(spark, read_topic_dump(spark, ws.path("topic", "*")), ws.table("readings"), ws.path("cp")).count()
    assert first == records.where("partition = 0").count()
    assert second == again == records.count()
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {ws.table('readings')}").collect()}
    assert props["quality"] == "silver"


def test_topic_reader_names_the_missing_connector(spark):
    # Building the Kafka reader needs the connector on the class path; without it Spark says so
    # when the source is resolved, before any connection is attempted.
    from meadowlark.sources.topics import read_topic

    try:
        read_topic(spark, "broker.invalid:9092", "sensor_data_topic")
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        pytest.skip("a Kafka connector is installed")


def test_decoding_matches_plain_python(spark):
    # Made-up payloads: each field is present with the right type, another type, JSON null or
    # missing; some payloads are cut off.
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    def field(good):
        return st.sampled_from(["missing", "null", "string", "number", "bool"]).map(lambda k: (k, good))

    payloads = st.lists(st.tuples(field("string"), field("number"), field("number"), field("string"),
                                  st.integers(0, 4)), min_size=20, max_size=60)
    values = {"string": "s-1", "number": 21.5, "bool": True, "null": None}
    stamp = "2026-03-01T00:01:13.626Z"

    def build(spec):
        names = ["sensor_id", "temperature", "humidity", "timestamp"]
        obj = {}
        for name, (kind, _good) in zip(names, spec[:4]):
            if kind != "missing":
                obj[name] = stamp if (name == "timestamp" and kind == "string") else values[kind]
        text = json.dumps(obj)
        return text[: len(text) // 2] if spec[4] == 0 else text

    def expected(text):
        try:
            obj = json.loads(text)
        except ValueError:
            return (None, None, None, False)
        num = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        sid = obj.get("sensor_id") if isinstance(obj.get("sensor_id"), str) else None
        has_ts = isinstance(obj.get("timestamp"), str)
        return (sid, num(obj.get("temperature")), num(obj.get("humidity")), has_ts)

    @settings(max_examples=5, deadline=None)
    @given(specs=payloads)
    def check(specs):
        texts = [build(s) for s in specs]
        got = Z.decode_readings(_messages(spark, texts)).orderBy("msg_offset").collect()
        for text, row in zip(texts, got):
            assert (row.sensor_id, row.temperature, row.humidity, row.timestamp is not None) == expected(text), text

    check()
