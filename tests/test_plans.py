"""Physical plans: filters reach the scan, unused columns are not read, aggregates combine map-side,
small sides are broadcast by size and per-key selections avoid a single-task window."""

from __future__ import annotations

from meadowlark.plans import employees as E
from meadowlark.plans import sales as S
from meadowlark.plans import sensors as Z
from meadowlark.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_to_the_scan(spark, sf):
    plan = _plan(S.active_vendor_rows(read_input(spark, sf, "vendor_catalog")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,A)]" in plan


def test_report_reads_only_needed_columns_and_combines_map_side(spark, sf):
    plan = _plan(S.sales_report(read_input(spark, sf, "sale_records"), read_input(spark, sf, "vendor_catalog")))
    assert "ReadSchema: struct<product_id:int,vendor_name:string>" in plan
    assert "partial_sum" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_amount_rejects_read_only_their_columns(spark, sf):
    plan = _plan(S.sales_without_vendor(read_input(spark, sf, "sale_records"), read_input(spark, sf, "vendor_catalog")))
    assert "ReadSchema: struct<product_id:int,sale_amount:string>" in plan


def test_rows_of_small_groups_are_shuffled_once_to_number_them(spark, sf):
    plan = _plan(E.employee_row_numbers(spark, sf))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_sensor_decode_parses_each_payload_once(spark, sf):
    plan = _plan(Z.readings_dedup(read_input(spark, sf, "sensor_messages")))
    assert plan.count("parseJson") == 1
    assert "Generate" in plan
