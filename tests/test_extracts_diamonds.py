"""Extract reconciliation and stone inventory merges."""

from __future__ import annotations

import pytest
from meadowlark.operators.sinks import csv_write
from meadowlark.plans import extracts as X
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace
from tests.oracle import assert_same_rows


@pytest.fixture(params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (X.extract_matched_rows, X.EXTRACT_MATCHED_ROWS_SQL),
    (X.extract_unmatched_rows, X.EXTRACT_UNMATCHED_ROWS_SQL),
])
def test_against_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_reconcile_from_csv(spark, tables):
    ws = new_workspace(spark, "reconcile_test")
    for name in ("batting_base", "batting_new"):
        csv_write(read_input(spark, tables, name), ws.path(name))
    result = X.reconcile_job(spark, ws.path("batting_base"), ws.path("batting_new"), ws.database)
    assert result.schema.simpleString() == (
        "struct<player_id:bigint,player_name:string,player_country:string,matches:int,total_runs:int,outcome:string>")
    assert_same_rows(result, X.RECONCILE_EXTRACTS_SQL, tables)
    assert spark.table(f"{ws.database}.unmatched_rows").count() == result.where("outcome = 'unmatched'").count()


def test_unmatched_keeps_null_countries(spark):
    new = spark.createDataFrame([(1, "a", None, 1, 1), (2, "b", "X", 1, 1), (3, "c", "Y", 1, 1)],
                                "player_id BIGINT, player_name STRING, player_country STRING, matches INT, total_runs INT")
    base = spark.createDataFrame([(9, "z", None, 1, 1), (8, "y", "X", 1, 1), (7, "w", "X", 1, 1)], new.schema)
    assert sorted(r.player_id for r in X.unmatched_rows(new, base).collect()) == [1, 3]
    assert sorted(r.player_id for r in X.matched_rows(new, base).collect()) == [2, 2]


def test_preview_is_bounded_and_made_of_base_rows(spark, tables):
    from collections import Counter

    rows = Counter(tuple(r) for r in X.extract_preview(spark, tables).collect())
    base = Counter(tuple(r) for r in X.batting_columns(read_input(spark, tables, "batting_base")).collect())
    assert sum(rows.values()) == min(20, sum(base.values()))
    assert all(base[row] >= n for row, n in rows.items())
