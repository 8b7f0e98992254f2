"""Landed CSV files: typed reads, once-only appends, listings, streams and quarantined lines."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql.types import StructType

from meadowlark.plans import landing as L
from meadowlark.streaming.files import inferred_json_schema, stream_in_batches, stream_json_files
from meadowlark.workspace import new_workspace
from tests.oracle import duckdb_rows, normalize

# Made-up landed files, including every kind of dirty line the loader must survive.
FILES = {
    "inbound/2026-02-28/a.csv": ["column1,column2", "1,alpha", "+2,beta", " 3,gamma", "12a,delta", "3.5,eps",
                                 "99999999999,zeta", "", "5", '6,"x, y",extra', '7,""', "-8,", '"9",quoted',
                                 ",blank"],
    "inbound/2026-03-01/b.csv": ["id,label", "10,h"],
    "inbound/2026-03-01/c.csv": ["column1,column2"],
    "inbound/2026-03-01/empty_first_line.csv": ["", "20,kept", "", "   ", "21,kept"],
}


def _build(root):
    for name, lines in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))


def _expected_rows():
    """Brute-force reading of FILES by the declared rules."""
    out = []
    for lines in FILES.values():
        for line in lines[1:]:
            if line == "":
                continue
            fields, cur, quoted = [], "", False
            for ch in line:
                if ch == '"':
                    quoted = not quoted
                elif ch == "," and not quoted:
                    fields.append(cur)
                    cur = ""
                else:
                    cur += ch
            fields.append(cur)
            first = fields[0]
            digits = first.lstrip("+-")
            c1 = int(first) if digits.isdigit() and len(first) - len(digits) <= 1 and -2**31 <= int(first) < 2**31 else None
            c2 = fields[1] if len(fields) > 1 and fields[1] != "" else None
            out.append((c1, c2))
    return Counter(out)


def test_typed_load_matches_brute_force(spark, scratch):
    _build(scratch)
    got = Counter(tuple(r) for r in L.typed_csv_load(spark, scratch).collect())
    assert got == _expected_rows()


def test_only_the_first_line_of_a_file_in_many_splits_is_skipped(spark, scratch):
    with open(os.path.join(scratch, "long.csv"), "w", encoding="utf-8") as fh:
        fh.write("column1,column2\n" + "".join(f"{i},row\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = L.typed_csv_load(spark, scratch)
        assert rows.rdd.getNumPartitions() > 4
        assert sorted(r.column1 for r in rows.collect()) == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_append_each_file_once(spark, scratch):
    _build(scratch)
    ws = new_workspace(spark, "append_test")
    table, log = ws.table("rows"), ws.table("files")
    first = L.typed_csv_append(spark, scratch, table, log).count()
    assert L.typed_csv_append(spark, scratch, table, log).count() == first
    os.makedirs(os.path.join(scratch, "inbound/2026-03-02"), exist_ok=True)
    with open(os.path.join(scratch, "inbound/2026-03-02/d.csv"), "w", encoding="utf-8") as fh:
        fh.write("column1,column2\n11,new\n")
    assert L.typed_csv_append(spark, scratch, table, log).count() == first + 1


def test_append_rerun_after_a_lost_log_entry_adds_nothing(spark, scratch):
    _build(scratch)
    ws = new_workspace(spark, "append_crash_test")
    table, log = ws.table("rows"), ws.table("files")
    first = L.typed_csv_append(spark, scratch, table, log).count()
    # Simulate a run that wrote its rows but died before recording its files.
    spark.sql(f"TRUNCATE TABLE {log}")
    assert L.typed_csv_append(spark, scratch, table, log).count() == first


def test_manifest(spark, scratch):
    _build(scratch)
    got = {r.path: (r.name, r.size) for r in L.landing_manifest(spark, scratch).collect()}
    expected = {name: (name.rsplit("/", 1)[-1], sum(len(x) + 1 for x in lines)) for name, lines in FILES.items()}
    assert got == expected


def test_stream_archives_and_takes_late_file(spark, scratch):
    ws = new_workspace(spark, "stream_test")
    landing_dir = os.path.join(scratch, "landing")
    _build(landing_dir)
    args = (landing_dir, ws.path("archive"), ws.table("stream_rows"), ws.path("checkpoint"))
    first = L.landing_stream(spark, *args).count()
    late = os.path.join(landing_dir, "inbound/2026-03-03/e.csv")
    os.makedirs(os.path.dirname(late), exist_ok=True)
    with open(late, "w", encoding="utf-8") as fh:
        fh.write("column1,column2\n20,late\n21,later\n")
    second = L.landing_stream(spark, *args).count()
    assert first == sum(_expected_rows().values())
    assert second == first + 2
    assert L.landing_stream(spark, *args).count() == second


def _files(folder: str) -> set[str]:
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names if not f.startswith(".")}


def test_every_ingested_file_is_archived_at_its_relative_path(spark, scratch):
    landing_dir, archive = os.path.join(scratch, "in"), os.path.join(scratch, "kept", "archive")
    names = {"a.csv", "day 1/b+c.csv", "day%201/ü.csv"}
    for name in (*names, "taken.csv"):
        os.makedirs(os.path.dirname(os.path.join(landing_dir, name)), exist_ok=True)
        with open(os.path.join(landing_dir, name), "w", encoding="utf-8") as fh:
            fh.write("column1,column2\n1,x\n")
    os.makedirs(archive)
    with open(os.path.join(archive, "taken.csv"), "w", encoding="utf-8") as fh:
        fh.write("an earlier file of that name")
    ws = new_workspace(spark, "archive_test")
    for _ in range(2):
        assert L.landing_stream(spark, landing_dir, archive, ws.table("rows"), ws.path("checkpoint")).count() == 4
        assert _files(archive) == names | {"taken.csv"}
        assert _files(landing_dir) == {"taken.csv"}
    with open(os.path.join(archive, "taken.csv"), encoding="utf-8") as fh:
        assert fh.read() == "an earlier file of that name"


def test_bad_lines_match_reference_sql(spark, sf, odd):
    for tables in (sf, odd):
        got = normalize(L.bad_lines(spark.read.parquet(f"{tables}/landed_lines.parquet")).collect())
        assert got == normalize(duckdb_rows(L.LANDED_BAD_LINES_SQL, tables))


def test_append_from_an_empty_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "inbound"), exist_ok=True)
    ws = new_workspace(spark, "append_empty_test")
    out = L.typed_csv_append(spark, os.path.join(scratch, "inbound"), ws.table("rows"), ws.table("files"))
    assert out.count() == 0 and out.columns == ["column1", "column2"]


def test_backslash_before_a_quote_is_an_ordinary_character(spark):
    folder = new_workspace(spark, "landing_quotes").path("landing")
    lines = spark.createDataFrame([("column1,column2\n3,\"a\\\",z\n4,\"b,c\"",)], "value STRING")
    lines.coalesce(1).write.text(folder)
    rows = L.typed_csv_load(spark, folder).collect()
    assert sorted(map(tuple, rows)) == [(3, "a\\"), (4, "b,c")]


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    for i in range(100):
        os.makedirs(f"{scratch}/in/{i}")
        with open(f"{scratch}/in/{i}/drop.json", "w") as file:
            file.write(f'{{"n": {i}, "more": true}}\n')
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    context, before, numbers = spark.sparkContext, spark.conf.get(setting), []
    group = f"listing-{scratch}"
    context.setJobGroup(group, "many folders")
    try:
        schema = inferred_json_schema(spark, f"{scratch}/in", f"{scratch}/schema", StructType.fromDDL("n BIGINT"))
        stream = stream_json_files(spark, f"{scratch}/in", schema, 60)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    query = stream_in_batches(stream, lambda rows, _: numbers.extend(r.n for r in rows.collect()), f"{scratch}/checkpoint")
    assert schema.fieldNames() == ["n", "more"] and sorted(numbers) == list(range(100))
    assert spark.conf.get(setting) == before
    tracker = context.statusTracker()
    for name in (group, str(query.runId)):
        stages = [s for job in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(job).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
        assert tasks and max(tasks) <= 4 * context.defaultParallelism
