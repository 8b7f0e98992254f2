"""Histories over loads, customer cohorts, items bought together and sensor outages."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from meadowlark.plans import customers as C
from meadowlark.plans import employee_history as H
from meadowlark.plans import key_tests as K
from meadowlark.plans import sensors as Z
from meadowlark.plans import vendor_history as V
from meadowlark.plans.employees import staff_loads
from tests.oracle import assert_same_rows

DAY = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", [
    (H.employee_history, H.EMPLOYEE_HISTORY_SQL),
    (V.vendor_status_history, V.VENDOR_STATUS_HISTORY_SQL),
    (V.sales_report_by_vendor_load, V.SALES_REPORT_BY_VENDOR_LOAD_SQL),
    (C.items_bought_together, C.ITEMS_BOUGHT_TOGETHER_SQL),
    (C.customer_value_scores, C.CUSTOMER_VALUE_SCORES_SQL),
    (Z.sensor_outages, Z.SENSOR_OUTAGES_SQL),
    (K.table_key_tests, K.TABLE_KEY_TESTS_SQL),
])
def test_against_reference_sql(spark, request, tables, job, sql):
    tables = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables), sql, tables)


def test_an_empty_table_passes_its_key_tests(spark):
    tests = K.key_tests(spark.createDataFrame([], "a INT, b INT"), "t", ["a", "b"]).collect()
    assert [tuple(r) for r in tests] == [("t", "not_null", 0, True), ("t", "unique", 0, True)]


def test_loads_applied_one_by_one_or_again_give_the_same_history(spark, odd, scratch):
    staff = staff_loads(spark, odd)
    history = H.EmployeeHistory(spark, f"{scratch}/versions")
    assert history.apply(staff.limit(0)) is None
    assert history.versions().count() == 0
    for load in (1, 2, 3, 3, 4, 5, 6, 6, 2):
        history.apply(staff.where(f"load_no = {load}"))
    assert_same_rows(history.versions(), H.EMPLOYEE_HISTORY_SQL, odd)


def test_a_corrected_load_takes_back_its_versions(spark, scratch):
    schema = "emp_no LONG, emp_name STRING, emp_age INT, load_no INT, loaded_at TIMESTAMP"

    def load(no, *rows):
        return spark.createDataFrame([(*r, no, DAY + dt.timedelta(no)) for r in rows], schema)

    history = H.EmployeeHistory(spark, f"{scratch}/versions")
    history.apply(load(1, (1, "Ann", 30), (2, None, None)))
    history.apply(load(2, (1, "Anne", 30), (2, None, None)))
    assert history.versions().count() == 3
    history.apply(load(2, (1, "Ann", 30), (2, None, None)))
    assert sorted((r.emp_no, r.load_no, r.valid_to) for r in history.versions().collect()) == [(1, 1, None), (2, 1, None)]


def test_vendor_changes_with_missing_load_numbers(spark):
    rows = [(1, "Ace", "A", 2), (1, "Ace", None, 2), (2, None, None, 2), (1, "Ace", "I", 5), (2, None, None, 5), (3, "Bo", "X", 5), (2, None, "I", 9)]
    loads = spark.createDataFrame([(*r, DAY + dt.timedelta(r[3])) for r in rows],
                                  "product_id LONG, vendor_name STRING, status STRING, load_no LONG, loaded_at TIMESTAMP")
    found = {tuple(r)[:3] + tuple(r)[4:] for r in V.vendor_changes(loads).collect()}
    assert found == {(1, "Ace", 5, "status", "A", "I"), (3, "Bo", 5, "added", None, "X"), (1, "Ace", 9, "removed", "I", None),
                     (3, "Bo", 9, "removed", "X", None), (2, None, 9, "status", None, "I")}


def test_sales_are_read_once_for_all_loads(spark, sf):
    plan = V.sales_report_by_vendor_load(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "sale_amount" in line]
    assert len(scans) == 1


def test_large_orders_lose_no_pair(spark):
    orders = {1: range(40), 2: range(30, 37), 3: [5], 4: range(0, 60, 3)}
    contents = spark.createDataFrame([(o, f"i{i:02}") for o, items in orders.items() for i in items], "order_number LONG, item STRING")
    found = sorted(tuple(r) for r in C.item_pairs(contents, together=7).collect())
    assert found == sorted(p for items in orders.values() for p in combinations([f"i{i:02}" for i in items], 2))


def test_cohorts_count_customers_once(spark):
    days = [("a", "2026-01-05"), ("a", "2026-01-05"), ("a", "2026-03-01"), ("b", "2026-01-31"), ("c", "2026-02-01"), (None, "2026-01-01"), ("d", None)]
    silver = spark.createDataFrame([(c, d and dt.date.fromisoformat(d)) for c, d in days], "customer_id STRING, order_date DATE")
    found = {(r.cohort_month.month, r.order_month.month, r.customers, r.cohort_size, r.share) for r in C.customer_retention(silver).collect()}
    assert found == {(1, 1, 2, 2, 1.0), (1, 3, 1, 2, 0.5), (2, 2, 1, 1, 1.0)}


def test_outages_across_slots_and_ongoing_ones(spark):
    readings = {"s": [0, 10, 20, 30.5, 45], "late": [5], "busy": [*range(46)], "edge": [36, 46]}
    rows = [("t", 0, n, '{"sensor_id": "%s", "timestamp": "%sZ"}' % (s, (DAY + dt.timedelta(seconds=t)).isoformat()), DAY)
            for n, (s, t) in enumerate((s, t) for s, times in readings.items() for t in times)]
    messages = spark.createDataFrame(rows, "topic STRING, kafka_partition INT, msg_offset LONG, payload STRING, published_at TIMESTAMP")
    found = {(r.sensor_id, (r.silent_from - DAY).total_seconds(), r.silent_to and (r.silent_to - DAY).total_seconds(), r.silent_seconds)
             for r in Z.outages(messages, 10).collect()}
    assert found == {("s", 20.0, 30.5, 10.5), ("s", 30.5, 45.0, 14.5), ("late", 5.0, None, 41.0)}
    assert Z.outages(messages.limit(0), 10).count() == 0
