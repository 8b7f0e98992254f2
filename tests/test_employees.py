"""Employee staging, dedup, curation and load history."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meadowlark.plans import employees as E
from meadowlark.workspace import new_workspace
from tests.oracle import assert_same_rows


@pytest.fixture(params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (E.dedup_employees, E.DEDUP_EMPLOYEES_SQL),
    (E.staff_rows_without_key, E.STAFF_ROWS_WITHOUT_KEY_SQL),
    (E.staging_reload, E.STAGING_RELOAD_SQL),
    (E.staff_load_diff, E.STAFF_LOAD_DIFF_SQL),
    (E.curate_employees, E.CURATE_EMPLOYEES_SQL),
    (E.curate_employees_replay, E.CURATE_EMPLOYEES_REPLAY_SQL),
])
def test_against_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_row_numbers_cover_each_group(spark, tables):
    numbered = E.employee_row_numbers(spark, tables).collect()
    staff = E.staff_loads(spark, tables).select("emp_no", "emp_name", "emp_age", "load_no").collect()
    assert Counter(tuple(r)[:4] for r in numbered) == Counter(tuple(r) for r in staff)
    groups = defaultdict(list)
    for r in numbered:
        groups[r.emp_no].append(r.row_num)
    for nums in groups.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_row_numbers_split_a_hot_key(spark):
    # Made-up rows: one key holds most rows and is spread over many input partitions.
    df = spark.range(0, 5000, numPartitions=16).select(
        F.when(F.col("id") % 10 < 8, F.lit(None)).otherwise(F.col("id") % 7).cast("bigint").alias("emp_no"),
        F.col("id").cast("string").alias("emp_name"))
    from meadowlark.operators.windows import row_number_by_key
    rows = row_number_by_key(df, ["emp_no"]).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.emp_no].append(r.row_num)
    assert sorted(groups[None]) == list(range(1, 4001))
    assert sum(len(v) for v in groups.values()) == 5000


def test_staging_first_run_creates_table(spark, sf):
    ws = new_workspace(spark, "staging_test")
    curation = E.EmployeeCuration(spark, ws)
    staff = E.staff_loads(spark, sf)
    assert not spark.catalog.tableExists(curation.staging)
    curation.run(staff.where("load_no = 3"), 3)
    assert curation.staging_rows().count() == staff.where("load_no = 3").count()


def test_replay_resumes_after_stop(spark, sf):
    ws = new_workspace(spark, "resume_test")
    staff = E.staff_loads(spark, sf)
    first = E.EmployeeCuration(spark, ws)
    first.replay(staff, upto=3)
    assert first.applied_loads() == 3
    resumed = E.EmployeeCuration(spark, ws)
    final = resumed.replay(staff)
    assert resumed.applied_loads() == 6
    assert_same_rows(final, E.CURATE_EMPLOYEES_REPLAY_SQL, sf)


def test_curated_schema_is_configurable(spark, sf):
    ws = new_workspace(spark, "schema_test")
    custom = f" curated_{ws.database} "
    curation = E.EmployeeCuration(spark, ws, custom_schema=custom)
    curation.replay(E.staff_loads(spark, sf), upto=1)
    assert spark.catalog.tableExists(f"{custom.strip()}.staff_curated")


def test_upsert_is_idempotent_under_fixed_clock(spark, sf):
    ws = new_workspace(spark, "idem_test")
    curation = E.EmployeeCuration(spark, ws)
    load = E.staff_loads(spark, sf).where("load_no = 1")
    once = curation.run(load, 1, clock=F.col("loaded_at")).collect()
    twice = curation.run(load, 2, clock=F.col("loaded_at")).collect()
    non_null = lambda rows: Counter(tuple(r) for r in rows if r.emp_no is not None)
    assert non_null(once) == non_null(twice)


def test_load_history(spark, sf):
    history = {r.load_no: r for r in E.staff_load_history(spark, sf).collect()}
    expected = {r.load_no: r.c for r in E.staff_loads(spark, sf).groupBy("load_no").agg(F.count("*").alias("c")).collect()}
    assert {k: v.row_count for k, v in history.items()} == expected
    assert all(v.file_count > 0 and v.byte_count > 0 for v in history.values())


def test_resume_after_a_run_died_before_its_log_entry(spark, sf):
    ws = new_workspace(spark, "crash_test")
    staff = E.staff_loads(spark, sf)
    curation = E.EmployeeCuration(spark, ws)
    curation.replay(staff, upto=2)
    # Simulate a run that stored its rows but died before its log entry.
    curation.run(staff.where("load_no = 3"), 3, clock=F.col("loaded_at"))
    applied = spark.createDataFrame([(1,), (2,)], "load_no INT").withColumn("applied_at", F.current_timestamp())
    applied.write.mode("overwrite").saveAsTable(curation.log)
    assert curation.applied_loads() == 2
    final = E.EmployeeCuration(spark, ws).replay(staff)
    assert_same_rows(final, E.CURATE_EMPLOYEES_REPLAY_SQL, sf)


def test_replay_of_no_loads_gives_an_empty_table(spark, sf):
    empty = E.staff_loads(spark, sf).where("load_no < 0")
    out = E.EmployeeCuration(spark, new_workspace(spark, "empty_test")).replay(empty)
    assert out.count() == 0 and out.columns == E.CURATED_COLUMNS


def test_current_load_view_follows_new_loads(spark, sf):
    ws = new_workspace(spark, "history_test")
    E.staff_load_history(spark, sf, database=ws.database)
    staff = E.staff_loads(spark, sf)
    newest = staff.agg(F.max("load_no")).first()[0]
    current = spark.table(f"{ws.database}.staff_current")
    assert current.count() == staff.where(F.col("load_no") == newest).count()
    assert {r.load_no for r in current.select("load_no").distinct().collect()} == {newest}


def test_a_small_load_leaves_other_parts_alone(spark, sf):
    curation = E.EmployeeCuration(spark, new_workspace(spark, "parts_test"))
    staff = E.staff_loads(spark, sf)
    curation.replay(staff, upto=1)

    def files():
        rows = spark.table(curation.curated).select(E.PART, F.input_file_name().alias("file")).distinct().collect()
        return {r[0]: r.file for r in rows}

    before = files()
    curation.run(staff.where("load_no = 2 AND emp_no IS NOT NULL").orderBy("emp_no").limit(1), 2)
    after = files()
    assert len(before) > 8
    assert len(before.items() - after.items()) == 1
