"""The flagship report reproduces three recorded reports, including vendor fan-out and dropped products.

The sales file behind the recorded reports is not available, so the sales here are made up for the
test: 1,664 rows per product whose amounts (exact in binary) add up to the single-vendor totals.
The vendor lists and expected totals are the recorded ones.
"""

from __future__ import annotations

import os

import pytest

from meadowlark.plans.sales import sales_report_job

# Product id, product name and per-row amount of the made-up sales (1,664 rows each).
SALES = [(1, "Widget A", 110.25), (2, "Gadget B", 190.625), (3, "Widget A", 140.5),
         (4, "Gizmo C", 290.125), (5, "Thingamajig D", 235.0)]
ROWS_PER_PRODUCT = 1664

# Recorded vendor lists: four vendors; one vendor per product; an 8-row block repeated ten times.
VENDORS_FOUR = ["1,Widget VENA,A", "2,Gadget VENB,A", "3,Widget VENA,I", "4,Gizmo VNEC,I"]
VENDORS_FIVE = ["1,Widget VENA,A", "2,Gadget VENB,A", "3,Widget VENA,X", "4,Gizmo VNEC,I", "5,Gadget VENE,A"]
VENDOR_BLOCK = ["1,Widget VENA,A", "2,Gadget VENB,A", "5,Gadget VENE,A", "7,Gadget VENG,A", "9,Gadget VENH,A",
                "3,Widget VENA,X", "4,Gizmo VNEC,I", "7,Gizmo TEST,A"]

# Recorded reports, largest total first.
REPORT_FOUR = [(4, "Gizmo C", "Gizmo VNEC", 482768.0), (2, "Gadget B", "Gadget VENB", 317200.0),
               (3, "Widget A", "Widget VENA", 233792.0), (1, "Widget A", "Widget VENA", 183456.0)]
REPORT_FIVE = [(4, "Gizmo C", "Gizmo VNEC", 482768.0), (5, "Thingamajig D", "Gadget VENE", 391040.0),
               (2, "Gadget B", "Gadget VENB", 317200.0), (3, "Widget A", "Widget VENA", 233792.0),
               (1, "Widget A", "Widget VENA", 183456.0)]
REPORT_BLOCK = [(4, "Gizmo C", "Gizmo VNEC", 4827680.0), (5, "Thingamajig D", "Gadget VENE", 3910400.0),
                (2, "Gadget B", "Gadget VENB", 3172000.0), (3, "Widget A", "Widget VENA", 2337920.0),
                (1, "Widget A", "Widget VENA", 1834560.0)]


def _write(path, header, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "".join(line + "\n" for line in lines))


@pytest.mark.parametrize("vendors,expected", [
    (VENDORS_FOUR, REPORT_FOUR),
    (VENDORS_FIVE, REPORT_FIVE),
    (VENDOR_BLOCK * 10, REPORT_BLOCK),
])
def test_recorded_reports(spark, scratch, vendors, expected):
    sales = [f"{pid},{name},{amount}" for pid, name, amount in SALES for _ in range(ROWS_PER_PRODUCT)]
    _write(os.path.join(scratch, "sales"), "product_id,product_name,sale_amount", sales)
    _write(os.path.join(scratch, "vendors"), "product_id,vendor_name,status", vendors)
    report = sales_report_job(spark, os.path.join(scratch, "sales"), os.path.join(scratch, "vendors"),
                              os.path.join(scratch, "report"))
    assert [tuple(r) for r in report.collect()] == expected
    with open(next(os.path.join(scratch, "report", f) for f in sorted(os.listdir(os.path.join(scratch, "report")))
                   if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "product_id,product_name,vendor_name,total_sales"
