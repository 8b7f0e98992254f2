"""Small operators on made-up rows: joins, views, literal rows, JSON export, sorting and quality rules."""

from __future__ import annotations

import json
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from meadowlark.operators import (
    expect_or_drop,
    join_inner,
    join_left_composite,
    join_sql_hint,
    json_records,
    limit_preview,
    rule_counts,
    sort_desc,
    temp_view_sql,
    violations,
)
from meadowlark.sources.tables import inline_rows

FACT = "product_id INT, product_name STRING, sale_amount DOUBLE"
DIM = "product_id INT, vendor_name STRING, status STRING"


def _fact(spark):
    return inline_rows(spark, [(1, "a", 1.0), (2, "b", 2.0), (None, "c", 3.0), (3, "d", None)], FACT)


def _dim(spark):
    return inline_rows(spark, [(1, "v1", "A"), (1, "v1b", "I"), (2, "v2", None), (None, "vx", "A")], DIM)


def test_inner_and_hinted_joins_agree(spark):
    plain = join_inner(_fact(spark), _dim(spark), ["product_id"])
    assert plain.columns == ["product_id", "product_name", "sale_amount", "vendor_name", "status"]
    hinted = join_sql_hint(_fact(spark), _dim(spark), ["product_id"], ["vendor_name", "status"])
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, hinted.collect()))
    assert len(plain.collect()) == 3  # product 1 twice, NULL ids never pair
    plan = hinted._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_left_composite_keeps_unmatched(spark):
    fact = inline_rows(spark, [("1", "x"), ("1", "y"), (None, "x")], "customer_id STRING, customer_name STRING")
    dim = inline_rows(spark, [("1", "x", "LA")], "customer_id STRING, customer_name STRING, city STRING")
    got = sorted((r.customer_id or "", r.customer_name, r.city or "") for r in
                 join_left_composite(fact, dim, ["customer_id", "customer_name"]).collect())
    assert got == [("", "x", ""), ("1", "x", "LA"), ("1", "y", "")]


def test_temp_view_sql(spark):
    out = temp_view_sql(spark, _dim(spark), "vendor_rows_view", "SELECT count(*) AS n FROM vendor_rows_view WHERE status = 'A'")
    assert out.first().n == 2


def test_json_records_keep_nulls(spark):
    records = [json.loads(r.json) for r in json_records(_dim(spark)).collect()]
    assert {"product_id": 2, "vendor_name": "v2", "status": None} in records


def test_sort_desc_puts_nan_first_and_null_last(spark):
    df = inline_rows(spark, [(1, None), (2, 5.0), (3, float("nan")), (4, 7.0)], "k INT, total DOUBLE")
    totals = [r.total for r in sort_desc(df, "total").collect()]
    assert math.isnan(totals[0]) and totals[1:3] == [7.0, 5.0] and totals[3] is None
    assert limit_preview(df, 2).count() == 2


def test_quality_rule_counts_and_quarantine(spark):
    df = _fact(spark)
    rules = {"has_product": "product_id IS NOT NULL", "has_amount": F.col("sale_amount").isNotNull()}
    observation = Observation("rules")
    kept = expect_or_drop(df, rules, observation)
    assert kept.count() == 2
    metrics = observation.get
    assert (metrics["has_product_kept"], metrics["has_product_dropped"]) == (3, 1)
    assert violations(df, rules).count() == 2
    counts = {r.rule: (r.kept_rows, r.dropped_rows) for r in rule_counts(df, rules).collect()}
    assert counts == {"has_product": (3, 1), "has_amount": (3, 1)}


def test_scale_settings_grow_with_input():
    from meadowlark.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    big = scale_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
