"""The command-line entry runs jobs with path arguments."""

from __future__ import annotations

import os

from meadowlark.cli import run
from meadowlark.operators.sinks import csv_write
from meadowlark.sources.tables import read_input
from tests.oracle import assert_same_rows
from meadowlark.plans.sales import SALES_BY_PRODUCT_SQL
from meadowlark.plans.extracts import RECONCILE_EXTRACTS_SQL


def test_sales_report_from_arguments(spark, sf, scratch):
    for name in ("sale_records", "vendor_catalog"):
        csv_write(read_input(spark, sf, name), os.path.join(scratch, name))
    args = ["sales-report", "--sales", os.path.join(scratch, "sale_records"),
            "--vendors", os.path.join(scratch, "vendor_catalog"), "--out", os.path.join(scratch, "report")]
    assert_same_rows(run(spark, args), SALES_BY_PRODUCT_SQL, sf)
    assert_same_rows(run(spark, [*args, "--via-tables"]), SALES_BY_PRODUCT_SQL, sf)


def test_reconcile_from_arguments(spark, sf, scratch):
    for name in ("batting_base", "batting_new"):
        csv_write(read_input(spark, sf, name), os.path.join(scratch, name))
    out = run(spark, ["reconcile-extracts", "--base", os.path.join(scratch, "batting_base"),
                      "--new", os.path.join(scratch, "batting_new")])
    assert_same_rows(out, RECONCILE_EXTRACTS_SQL, sf)


def test_named_workspace_keeps_the_curated_table(spark, sf):
    from meadowlark.plans.employees import CURATE_EMPLOYEES_REPLAY_SQL
    name = f"cli_{os.getpid()}_{id(spark)}"
    first = run(spark, ["--workspace", name, "curate-employees", "--tables", sf, "--upto", "3"]).count()
    assert first > 0
    final = run(spark, ["--workspace", name, "curate-employees", "--tables", sf])
    assert_same_rows(final, CURATE_EMPLOYEES_REPLAY_SQL, sf)
