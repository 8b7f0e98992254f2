"""Erasing customers from stored tables and their files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meadowlark.operators.erasure import RowEraser
from meadowlark.operators.sinks import replace_partitions
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace

IDS = ["7000001", "10000003"]
DAY = dt.date(2026, 1, 1)
ROWS = [("a", 1, DAY, 0), ("a", 1, DAY, 0), ("b", 2, DAY, 0), (None, 3, DAY, 1), ("a", 4, None, 1), ("c", 5, None, 0), ("A", 6, None, 0)]


@pytest.fixture()
def tables(spark):
    """A table by day and batch, and a plain one, with the same rows."""
    ws = new_workspace(spark, "erasure_test")
    spark.sql(f"CREATE TABLE {ws.table('parted')} (id STRING, n INT, day DATE, batch LONG) USING parquet PARTITIONED BY (day, batch)")
    rows = spark.createDataFrame(ROWS, "id STRING, n INT, day DATE, batch LONG")
    replace_partitions(rows, ws.table("parted"))
    rows.write.saveAsTable(ws.table("plain"))
    return ws


def content(spark, table):
    spark.catalog.refreshTable(table)
    return sorted(map(tuple, spark.table(table).collect()), key=str)


def left(*ids):
    return sorted((r for r in ROWS if r[0] not in ids), key=str)


def in_files(spark, ws, table):
    """Ids in all files under a table's folder, whatever the catalog lists."""
    return {r.id for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{ws.root}/warehouse/{table}").select("id").collect()}


def test_rows_of_given_keys_go_and_all_others_stay(spark, tables):
    names = [tables.table("parted"), tables.table("plain")]
    eraser = RowEraser(spark, "id", tables.path("log"))
    report = eraser.erase(names, ["a", "a", "unknown", None]).collect()
    assert sorted(map(tuple, report)) == [("parted", 7, 3, 4), ("plain", 7, 3, 4)]
    for name in names:
        assert content(spark, name) == left("a")
        assert in_files(spark, tables, name.split(".")[-1]) == {"b", "c", "A", None}
    assert {tuple(r)[1:] for r in eraser.erase(names, ["a"]).collect()} == {(4, 0, 4)}
    assert {tuple(r)[1:] for r in eraser.erase(names, []).collect()} == {(4, 0, 4)}
    assert {tuple(r)[1:] for r in eraser.erase(names, ["b", "c", "A"]).collect()} == {(4, 3, 1)}
    assert {tuple(r)[1:] for r in eraser.erase(names, ["b"]).collect()} == {(1, 0, 1)}


def test_an_empty_table(spark, tables):
    spark.sql(f"CREATE TABLE {tables.table('none')} (id STRING, batch LONG) USING parquet PARTITIONED BY (batch)")
    assert RowEraser(spark, "id", tables.path("log")).erase([tables.table("none")], ["a"]).collect() == [("none", 0, 0, 0)]


@pytest.mark.parametrize("step", ["before the plan", "before the swap", "between tables", "before the streams", "before the mark"])
def test_an_erasure_that_stops_midway_is_finished(spark, tables, monkeypatch, step):
    names = [tables.table("parted"), tables.table("plain")]
    calls = []

    def stop(*_):
        raise RuntimeError("stopped")

    eraser = RowEraser(spark, "id", tables.path("log"), lambda: calls.append(1))
    with monkeypatch.context() as patch:
        replace, store = RowEraser._replace, RowEraser._store_rest
        if step == "before the plan":
            patch.setattr(RowEraser, "_store_rest", lambda *a: stop() if a[2] == names[1] else store(*a))
        elif step == "before the swap":
            patch.setattr(RowEraser, "_replace", stop)
        elif step == "between tables":
            patch.setattr(RowEraser, "_replace", lambda *a: stop() if a[2] == names[1] else replace(*a))
        elif step == "before the streams":
            patch.setattr(eraser, "settle", stop)
        else:
            patch.setattr(eraser, "settle", lambda: (calls.append(1), stop()))
        with pytest.raises(RuntimeError):
            eraser.erase(names, ["a"])
    eraser.finish()
    expected = left() if step == "before the plan" else left("a")
    assert [content(spark, n) for n in names] == [expected, expected]
    assert bool(calls) == (step != "before the plan")
    done = len(calls)
    eraser.finish()
    assert len(calls) == done


def land(spark, tables, ws, months):
    drops = read_input(spark, tables, "order_drops").withColumn("day", F.to_date("landed_at")).where(f"month(landed_at) {months}")
    drops.drop("source_file", "landed_at").write.mode("append").option("ignoreNullFields", "false").partitionBy("day") \
        .json(ws.path("landing", "orders"))
