"""Merging small files of a table that a stream fills."""

from __future__ import annotations

import datetime as dt

import pytest

from meadowlark.operators.compaction import FileMerger, stored_files
from meadowlark.operators.sinks import replace_partitions
from meadowlark.workspace import new_workspace

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]


@pytest.fixture()
def merger(spark):
    ws = new_workspace(spark, "merge_test")
    table = ws.table("t")
    spark.sql(f"CREATE TABLE {table} (id LONG, note STRING, day DATE, batch LONG) USING parquet PARTITIONED BY (day, batch)")
    for batch in range(4):
        add(spark, table, batch)
    return FileMerger(spark, table, "day", "batch", ws.path("merges"))


def add(spark, table, batch):
    """Rows of every day but one, each in a file of its own; one row comes twice."""
    rows = [(i % 5, None if i == 3 else "x", day, batch) for i in range(6) for day in DAYS if (day, batch) != (DAYS[1], 2)]
    replace_partitions(spark.createDataFrame(rows, "id LONG, note STRING, day DATE, batch LONG").repartition(3), table)


def content(merger):
    return sorted(map(str, merger._rows().select("id", "note", "day").collect()))


def files(merger):
    return {r.file for r in stored_files(merger._rows(), "day").collect()}


def test_one_file_a_day_and_the_same_rows(spark, merger):
    before = content(merger)
    report = {r.day: r for r in merger.merge(3).collect()}
    assert content(merger) == before
    assert {d: (r.row_count, r.files_after) for d, r in report.items()} == {DAYS[0]: (24, 1), DAYS[1]: (18, 1), None: (24, 1)}
    assert all(r.files_before > 1 and r.bytes_after > 0 for r in report.values())
    kept = files(merger)
    merger.merge(3)
    assert files(merger) == kept
    add(spark, merger.table, 4)
    assert len(content(merger)) == len(before) + 18
    assert all(r.files_after == 1 for r in merger.merge(4).collect())


def test_a_batch_that_may_come_again_is_left_alone(spark, merger):
    before = content(merger)
    merger.merge(2)
    add(spark, merger.table, 3)
    assert content(merger) == before


def test_large_days_keep_several_files(spark, merger):
    """Parts of a few rows stand for full ones here, so Spark must not join them as too small."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        check_large_days(merger)
    finally:
        spark.conf.unset(setting)


def check_large_days(merger):
    before = content(merger)
    report = merger.merge(3, target_bytes=100).collect()
    assert all(1 < r.files_after <= r.files_before for r in report) and content(merger) == before
    kept = files(merger)
    merger.merge(3, target_bytes=100)
    assert files(merger) == kept


@pytest.mark.parametrize("step", ["before the plan", "before the swap", "before the drop", "before the mark"])
def test_a_merge_that_stops_midway_is_finished(spark, merger, monkeypatch, step):
    before = content(merger)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if step == "before the plan":
            patch.setattr(FileMerger, "_same_group", stop)
        elif step == "before the swap":
            patch.setattr(FileMerger, "_replace", stop)
        elif step == "before the drop":
            patch.setattr("meadowlark.operators.compaction.replace_partitions", lambda df, t: (replace_partitions(df, t), stop()))
        else:
            replace = FileMerger._replace
            patch.setattr(FileMerger, "_replace", lambda *a: (replace(*a), stop()))
        with pytest.raises(RuntimeError):
            merger.merge(3)
    merger.finish()
    assert content(merger) == before
    assert all(r.files_after == 1 for r in merger.merge(3).collect())
    assert content(merger) == before
