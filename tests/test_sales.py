"""Sales report family against reference SQL, plus plan and edge checks."""

from __future__ import annotations

import math

import pytest

from meadowlark.operators.sinks import csv_write
from meadowlark.plans import sales as S
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace
from tests.oracle import assert_same_rows


@pytest.fixture(params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _csv_inputs(spark, tables_dir):
    ws = new_workspace(spark, "test_sales_csv")
    for name in ("sale_records", "vendor_catalog"):
        csv_write(read_input(spark, tables_dir, name), ws.path(name))
    return ws


def test_sales_report_job_from_csv(spark, tables):
    ws = _csv_inputs(spark, tables)
    report = S.sales_report_job(spark, ws.path("sale_records"), ws.path("vendor_catalog"), ws.path("out"))
    assert report.schema.simpleString() == "struct<product_id:int,product_name:string,vendor_name:string,total_sales:double>"
    assert_same_rows(report, S.SALES_BY_PRODUCT_SQL, tables)
    totals = [r.total_sales for r in report.collect()]
    # NaN first, then descending numbers, NULL last.
    nan_prefix = [t for t in totals if t is not None and math.isnan(t)]
    numbers = [t for t in totals if t is not None and not math.isnan(t)]
    assert totals[: len(nan_prefix)] == nan_prefix or not nan_prefix
    assert numbers == sorted(numbers, reverse=True)
    assert all(t is None for t in totals[len(totals) - totals.count(None):])


def test_sales_report_tables_job_is_rerunnable(spark, sf):
    ws = _csv_inputs(spark, sf)
    for _ in range(2):
        report = S.sales_report_tables_job(spark, ws.path("sale_records"), ws.path("vendor_catalog"), ws.path("out"), ws.database)
    assert_same_rows(report, S.SALES_BY_PRODUCT_SQL, sf)
    assert spark.table(f"{ws.database}.sales_bucket").count() == read_input(spark, sf, "sale_records").count()


@pytest.mark.parametrize("job,sql", [
    (S.sales_by_active_vendor, S.SALES_BY_ACTIVE_VENDOR_SQL),
    (S.sales_by_product_distinct_vendors, S.SALES_BY_PRODUCT_DISTINCT_VENDORS_SQL),
    (S.sales_vendor_join, S.SALES_VENDOR_JOIN_SQL),
    (S.sales_without_vendor_job, S.SALES_WITHOUT_VENDOR_SQL),
    (S.vendor_status_counts_job, S.VENDOR_STATUS_COUNTS_SQL),
    (S.active_vendors, S.ACTIVE_VENDORS_SQL),
    (S.active_vendor_count, S.ACTIVE_VENDOR_COUNT_SQL),
    (S.vendor_duplicate_products_job, S.VENDOR_DUPLICATE_PRODUCTS_SQL),
    (S.sales_typed_load, S.TYPED_SALES_SQL),
    (S.sale_amount_rejects, S.SALE_AMOUNT_REJECTS_SQL),
    (S.bucketed_sales_vendor_join, S.SALES_VENDOR_JOIN_SQL),
    (S.active_vendor_view, S.ACTIVE_VENDORS_SQL),
    (S.publish_vendors, "SELECT * FROM vendor_catalog"),
    (S.sales_table_profile, S.TABLE_PROFILE_SQL),
    (S.top_selling_products, S.TOP_SELLING_PRODUCTS_SQL),
])
def test_against_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_top_selling_products(spark, sf):
    top = S.top_selling_products(spark, sf).collect()
    full = S.sales_report(read_input(spark, sf, "sale_records"), read_input(spark, sf, "vendor_catalog")).collect()
    assert len(top) == min(20, len(full))
    assert [str(r.total_sales) for r in top] == [str(r.total_sales) for r in full[: len(top)]]


def test_lenient_amounts(spark):
    rows = [(1, "p", v) for v in ["123.45", "-12.00", " 42.00 ", "1e3", "NaN", "n/a", "N/A", "unknown", "",
                                  "  ", None, "12,50", "1,234.50", "$19.99", "inf", "1.5d", ".5", "7."]]
    df = spark.createDataFrame(rows, "product_id INT, product_name STRING, sale_amount STRING")
    got = [r.sale_amount for r in S.typed_sales(df).collect()]
    assert got[:4] == [123.45, -12.0, 42.0, 1000.0] and math.isnan(got[4])
    assert got[5:16] == [None] * 11
    assert got[16:] == [0.5, 7.0]
    rejected = [r.sale_amount for r in S.rejected_amounts(df).collect()]
    assert rejected == ["n/a", "N/A", "unknown", "", "  ", "12,50", "1,234.50", "$19.99", "inf", "1.5d"]


def test_report_plan_broadcasts_vendors_and_prunes_columns(spark, sf):
    plan = S.sales_report(read_input(spark, sf, "sale_records"), read_input(spark, sf, "vendor_catalog"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "status" not in plan.split("ReadSchema")[-1] or "vendor_catalog" not in plan


def test_bucketed_join_has_no_exchange_below_join(spark, sf):
    joined = S.bucketed_sales_vendor_join(spark, sf)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_list_tables_and_profile(spark, sf):
    listed = S.published_tables(spark, sf).collect()
    assert sorted(r.table_name for r in listed) == ["sales_bucket", "vendor_bucket"]
    assert not any(r.is_temporary for r in listed)
    profile = {(r.table_name, r.column_name): (r.data_type, r.ordinal) for r in S.sales_table_profile(spark, sf).collect()}
    assert profile[("sale_records", "product_id")] == ("int", 1)
    assert profile[("vendor_catalog", "status")] == ("string", 3)


def test_publish_trims_custom_schema(spark, sf):
    custom = f"  zone_{new_workspace(spark, 'x').database}  "
    rows = S.publish_vendors(spark, sf, alias="vendors", custom_schema=custom)
    assert spark.catalog.tableExists(f"{custom.strip()}.vendors")
    assert rows.count() == read_input(spark, sf, "vendor_catalog").count()


def test_view_follows_table(spark, sf):
    ws = new_workspace(spark, "view_test")
    view = S.active_vendor_view(spark, sf, database=ws.database)
    before = view.count()
    spark.createDataFrame([(1, "x", "A")], "product_id INT, vendor_name STRING, status STRING") \
        .write.mode("append").saveAsTable(f"{ws.database}.vendors")
    assert spark.table(f"{ws.database}.active_vendors").count() == before + 1


def test_active_vendor_lookup_refresh_and_export(spark, sf):
    lookup = S.active_vendor_lookup(spark, sf)
    n = lookup.get().count()
    summary = lookup.summary().first()
    assert summary.n == n and summary.has_data == (n > 0)
    exported = lookup.export_json().first()[0]
    assert exported.startswith("{") and '"status":"A"' in exported
    assert lookup.refresh().count() == n


def test_names_made_of_digits_stay_text(spark, scratch):
    csv_write(spark.createDataFrame([(1, "007", "2.5")], "product_id INT, product_name STRING, sale_amount STRING"), f"{scratch}/sales")
    csv_write(spark.createDataFrame([(1, "0010", "A")], "product_id INT, vendor_name STRING, status STRING"), f"{scratch}/vendors")
    report = S.sales_report_job(spark, f"{scratch}/sales", f"{scratch}/vendors", f"{scratch}/report")
    assert [tuple(r) for r in report.collect()] == [(1, "007", "0010", 2.5)]
