"""One bad value gives NULL in its own row and leaves the job and the other rows alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meadowlark.functions.json import decode_json_fields
from meadowlark.functions.numbers import shortest_decimal_text
from meadowlark.functions.time import epoch_text_to_date, epoch_text_to_timestamp
from meadowlark.operators.merge import merge_columns
from meadowlark.plans.sales import typed_sales


def _column(spark, values, column):
    rows = spark.createDataFrame(list(enumerate(values)), "n INT, v STRING")
    return [r[0] for r in rows.orderBy("n").select(column(F.col("v"))).collect()]


def test_epoch_outside_the_calendar(spark):
    values = ["1767259086", "9999999999999999"]
    assert [str(x) for x in _column(spark, values, epoch_text_to_date)] == ["2026-01-01", "None"]
    assert _column(spark, values, epoch_text_to_timestamp)[1] is None


def test_product_id_that_is_no_number(spark):
    sales = spark.createDataFrame([("7", "a", "1.5"), ("x7", "b", "2")], "product_id STRING, product_name STRING, sale_amount STRING")
    assert [tuple(r) for r in typed_sales(sales).orderBy("product_name").collect()] == [(7, "a", 1.5), (None, "b", 2.0)]


@pytest.mark.parametrize("payload, expected", [
    ('{"t": "2026-03-01T12:00:00Z"}', True), ('{"t": "2026-03-01T12:00:00Z"} xyz', False),
    ('{"t": "2026-03-01T12:00:00Z"}{"t": "2026-03-01T12:00:00Z"}', False), ('{"t": "2026-03-01T12:00:00Z"},"end"', False),
    ('{"t": "2026-03-01T12:00:00"}', False), ('{"t": "2026"}', False), ('{"t": "T12:00"}', False), ("[1]", False),
])
def test_json_payload_is_one_object_with_an_instant(spark, payload, expected):
    decoded = _column(spark, [payload], lambda v: decode_json_fields(v, {"t": "timestamp"})["t"])
    assert (decoded[0] is not None) == expected


def test_small_decimals_have_no_exponent(spark):
    rows = spark.createDataFrame([(0.0005,), (0.3,), (2.0,), (12345678.5,)], "v DOUBLE")
    assert [r[0] for r in rows.select(shortest_decimal_text("v")).collect()] == ["0.0005", "0.3", "2", "12345678.5"]


def test_repeated_changes_fail_only_where_they_match(spark):
    target = spark.createDataFrame([("a", 1)], "k STRING, v INT")
    twice = spark.createDataFrame([("b", 2), ("b", 3)], "k STRING, v INT")
    merged = merge_columns(target, twice, ["k"], {"v": "v"}, {"k": "k", "v": "v"})
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 2), ("b", 3)]
