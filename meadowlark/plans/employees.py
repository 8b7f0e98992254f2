"""Employee curation: staged loads, one row per employee, audit stamps and an upsert on ``emp_no``.

Every load is a full staging file of ``emp_no``, ``emp_name``, ``emp_age`` plus ``load_no`` and
``loaded_at``. A curation run

1. reloads the staging table with the load (truncate and insert, keeping its definition),
2. keeps one whole row per ``emp_no`` (NULL keys form one group),
3. stamps ``batch_nbr``, ``created_at`` and ``updated_at``,
4. upserts into the curated table: matching keys are replaced, new keys inserted, nothing
   deleted; NULL keys never match, so each run's NULL-key row is added again.

The curated table is partitioned by a hash of the employee number, and a run rewrites only the parts that its
employees fall into. Rows without a number, which nothing can match, have a part for each load. Writing a load
again therefore gives the same table: a run that dies half-way is repeated, since the log of applied loads is
written last.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.operators.catalog import create_schema, resolve_schema_name
from meadowlark.operators.merge import upsert_by_key
from meadowlark.operators.sinks import append_load, current_load, load_history, replace_partitions, truncate_reload
from meadowlark.operators.windows import dedup_by_key, row_number_by_key
from meadowlark.sources.tables import read_input
from meadowlark.workspace import Workspace, new_workspace

STAFF_COLUMNS = ["emp_no", "emp_name", "emp_age", "load_no", "loaded_at"]
CURATED_COLUMNS = ["emp_no", "emp_name", "emp_age", "batch_nbr", "created_at", "updated_at"]
#: Column that names a curated row's part of the table, and the number of parts.
PART, PARTS = "emp_part", 16
CURATED_SCHEMA = "emp_no BIGINT, emp_name STRING, emp_age INT, batch_nbr INT, created_at TIMESTAMP, updated_at TIMESTAMP"


def staff_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff load rows with the columns the curation uses."""
    return read_input(spark, tables_dir, "staff_loads").select(*STAFF_COLUMNS)


def one_row_per_employee(staged: DataFrame, keys: Iterable[str] = ("emp_no",)) -> DataFrame:
    """One whole staged row per key; the kept row is the smallest by name, then age (NULL first)."""
    return dedup_by_key(staged, list(keys))


def stamp_audit(df: DataFrame, batch_nbr: int = 1, clock: Column | None = None) -> DataFrame:
    """Curated columns with a literal batch number and created/updated times from ``clock``
    (one value per query when it is ``current_timestamp()``, the default)."""
    now = clock if clock is not None else F.current_timestamp()
    return df.select(
        "emp_no", "emp_name", "emp_age",
        F.lit(batch_nbr).cast("int").alias("batch_nbr"),
        now.cast("timestamp").alias("created_at"),
        now.cast("timestamp").alias("updated_at"),
    )


class EmployeeCuration:
    """Staging and curated tables of one deployment, and the runs that feed them."""

    def __init__(self, spark: SparkSession, workspace: Workspace, curated_alias: str = "staff_curated",
                 custom_schema: str | None = None, default_schema: str | None = None, parts: int = PARTS):
        self.spark = spark
        self.parts = parts
        self.ws = workspace
        self.staging = workspace.table("staff_staging")
        self.log = workspace.table("curation_log")
        self.source = workspace.table("curation_source")
        schema = resolve_schema_name(custom_schema, default_schema or workspace.database)
        create_schema(spark, schema, workspace.path("curated_schema") if schema != workspace.database else None)
        self.curated = f"{schema}.{curated_alias}"

    def applied_loads(self) -> int:
        """Largest load number already applied (0 before the first run)."""
        if not self.spark.catalog.tableExists(self.log):
            return 0
        return self.spark.table(self.log).agg(F.max("load_no")).first()[0] or 0

    def run(self, load: DataFrame, load_no: int, batch_nbr: int = 1, clock: Column | None = None) -> DataFrame:
        """Stage ``load``, dedup, stamp and upsert it; return the curated table afterwards."""
        truncate_reload(self.spark, load.select(*STAFF_COLUMNS), self.staging)
        # Stored once: the upsert reads it several times, a lost executor must not change
        # it half-way, and the audit clock must hold one value for the whole run.
        stamped = stamp_audit(one_row_per_employee(self.spark.table(self.staging)), batch_nbr, clock)
        part = F.pmod(F.xxhash64("emp_no"), F.lit(self.parts)).cast("int")
        stamped.withColumn(PART, F.when(F.col("emp_no").isNull(), -1 - load_no).otherwise(part)) \
            .write.mode("overwrite").saveAsTable(self.source)
        source = self.spark.table(self.source)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.curated} ({CURATED_SCHEMA}, {PART} INT) USING parquet PARTITIONED BY ({PART})")
        touched = [r[0] for r in source.where("emp_no IS NOT NULL").select(PART).distinct().collect()]  # numbers of parts
        target = self.spark.table(self.curated).where(F.col(PART).isin(touched))
        replace_partitions(upsert_by_key(target, source, ["emp_no"]).hint("rebalance", PART), self.curated)
        self.spark.createDataFrame([(load_no,)], "load_no INT").withColumn(
            "applied_at", F.current_timestamp()
        ).write.mode("append").saveAsTable(self.log)
        return self.curated_rows()

    def curated_rows(self) -> DataFrame:
        """The curated table without the column that names its parts."""
        return self.spark.table(self.curated).select(*CURATED_COLUMNS)

    def replay(self, staff: DataFrame, upto: int | None = None, batch_nbr: int = 1) -> DataFrame:
        """Apply every load in load order up to ``upto``, each stamped with its own ``loaded_at``,
        resuming after the last load already applied."""
        load_nos = [r[0] for r in staff.select("load_no").distinct().orderBy("load_no").collect()]
        done = self.applied_loads()
        for load_no in load_nos:
            if load_no <= done or (upto is not None and load_no > upto):
                continue
            self.run(staff.where(F.col("load_no") == load_no), load_no, batch_nbr, clock=F.col("loaded_at"))
        if not self.spark.catalog.tableExists(self.curated):
            return self.spark.createDataFrame([], CURATED_SCHEMA)
        return self.curated_rows()

    def staging_rows(self) -> DataFrame:
        return self.spark.table(self.staging)


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def staging_reload(spark: SparkSession, tables_dir: str, load_no: int = 2) -> DataFrame:
    """Reload a fresh staging table load by load up to ``load_no``; return what it holds."""
    ws = new_workspace(spark, "staging_reload")
    staging = ws.table("staff_staging")
    staff = staff_loads(spark, tables_dir)
    loads = [r[0] for r in staff.select("load_no").distinct().orderBy("load_no").collect()]
    for k in [n for n in loads if n <= load_no]:
        truncate_reload(spark, staff.where(F.col("load_no") == k), staging)
    return spark.table(staging)


def curate_employees(spark: SparkSession, tables_dir: str, load_no: int = 2, batch_nbr: int = 1) -> DataFrame:
    """Curated table after the run of ``load_no``, earlier loads applied first."""
    curation = EmployeeCuration(spark, new_workspace(spark, "curate_employees"))
    return curation.replay(staff_loads(spark, tables_dir), upto=load_no, batch_nbr=batch_nbr)


def curate_employees_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated table after every load has been applied in order."""
    curation = EmployeeCuration(spark, new_workspace(spark, "curate_replay"))
    return curation.replay(staff_loads(spark, tables_dir))


def employee_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row numbered 1..n within its ``emp_no`` group."""
    rows = staff_loads(spark, tables_dir).select("emp_no", "emp_name", "emp_age", "load_no")
    return row_number_by_key(rows, ["emp_no"])


def dedup_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per (load_no, emp_no)."""
    rows = staff_loads(spark, tables_dir).select("load_no", "emp_no", "emp_name", "emp_age")
    return dedup_by_key(rows, ["load_no", "emp_no"])


def staff_rows_without_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with no employee number, which an upsert can never match."""
    return staff_loads(spark, tables_dir).where(F.col("emp_no").isNull())


def staff_invalid_ages(spark: SparkSession, tables_dir: str, youngest: int = 16, oldest: int = 100) -> DataFrame:
    """Staff rows whose age is present but outside ``youngest..oldest``, for a quarantine table."""
    staff = staff_loads(spark, tables_dir)
    return staff.where(F.col("emp_age").isNotNull() & ~F.col("emp_age").between(youngest, oldest))


def staff_load_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, employee numbers new to it (``insert``) or seen in an earlier load (``update``).

    One hash partitioning on ``emp_no`` serves both the distinct (load, employee) pairs and the
    first-load window, so the staff rows are read once and shuffled once.
    """
    rows = staff_loads(spark, tables_dir).where(F.col("emp_no").isNotNull()).select("load_no", "emp_no")
    pairs = rows.repartition("emp_no").distinct()
    first = F.min("load_no").over(Window.partitionBy("emp_no"))
    return pairs.select(
        "load_no", "emp_no", F.when(F.col("load_no") == first, "insert").otherwise("update").alias("change"))


def staff_load_history(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store each load as its own version, publish the newest as the current table, and report
    rows, files and bytes per load."""
    ws = new_workspace(spark, "staff_history")
    database = database or ws.database
    path = ws.path("staff_history")
    append_load(staff_loads(spark, tables_dir), path, "load_no")
    publish_current_load(spark, path, f"{database}.staff_history", f"{database}.staff_current")
    return load_history(spark, path, "load_no").select("load_no", "row_count", "file_count", "byte_count")


def publish_current_load(spark: SparkSession, path: str, history_table: str, current_view: str) -> None:
    """Register the per-load folder as a table and a view of its newest load. The view finds the
    newest load when read, so it follows every load appended later."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {history_table} USING parquet LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {history_table}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {current_view} AS SELECT * FROM {history_table} "
        f"WHERE load_no = (SELECT max(load_no) FROM {history_table})"
    )


def staff_current_load(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored load."""
    return current_load(spark, path, "load_no")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

_DEDUP = """
  SELECT * FROM (
    SELECT load_no, emp_no, emp_name, emp_age, loaded_at,
           row_number() OVER (PARTITION BY load_no, emp_no
                              ORDER BY emp_name ASC NULLS FIRST, emp_age ASC NULLS FIRST) AS rn
    FROM staff_loads) WHERE rn = 1"""

DEDUP_EMPLOYEES_SQL = f"SELECT load_no, emp_no, emp_name, emp_age FROM ({_DEDUP})"

STAFF_ROWS_WITHOUT_KEY_SQL = "SELECT emp_no, emp_name, emp_age, load_no, loaded_at FROM staff_loads WHERE emp_no IS NULL"

STAGING_RELOAD_SQL = "SELECT emp_no, emp_name, emp_age, load_no, loaded_at FROM staff_loads WHERE load_no = 2"

STAFF_LOAD_DIFF_SQL = """
WITH p AS (SELECT DISTINCT load_no, emp_no FROM staff_loads WHERE emp_no IS NOT NULL)
SELECT load_no, emp_no,
       CASE WHEN load_no = min(load_no) OVER (PARTITION BY emp_no) THEN 'insert' ELSE 'update' END AS change
FROM p"""

CURATE_EMPLOYEES_SQL = f"""
WITH s AS ({_DEDUP}),
c1 AS (SELECT emp_no, emp_name, emp_age, 1 AS batch_nbr, loaded_at AS created_at, loaded_at AS updated_at
       FROM s WHERE load_no = 1),
s2 AS (SELECT emp_no, emp_name, emp_age, 1 AS batch_nbr, loaded_at AS created_at, loaded_at AS updated_at
       FROM s WHERE load_no = 2)
SELECT * FROM c1 WHERE emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM s2 WHERE emp_no IS NOT NULL)
UNION ALL SELECT * FROM s2"""

CURATE_EMPLOYEES_REPLAY_SQL = f"""
WITH s AS ({_DEDUP}),
latest AS (SELECT s.*, max(load_no) OVER (PARTITION BY emp_no) AS last_load FROM s WHERE emp_no IS NOT NULL)
SELECT emp_no, emp_name, emp_age, 1 AS batch_nbr, loaded_at AS created_at, loaded_at AS updated_at
FROM latest WHERE load_no = last_load
UNION ALL
SELECT emp_no, emp_name, emp_age, 1, loaded_at, loaded_at FROM s WHERE emp_no IS NULL"""

STAFF_LOAD_ROWS_SQL = "SELECT load_no, COUNT(*) AS row_count FROM staff_loads GROUP BY load_no"

STAFF_INVALID_AGES_SQL = """
SELECT emp_no, emp_name, emp_age, load_no, loaded_at FROM staff_loads
WHERE emp_age IS NOT NULL AND NOT (emp_age BETWEEN 16 AND 100)"""
