"""Every version of every employee, with the period in which it held.

The curated table keeps an employee's latest row; this history keeps the earlier ones. A version starts at an
employee's first load and wherever name or age differ from the version before. The stored table has a partition
for each load, holding the versions that the load started, so

* applying a load again writes its partition again and adds nothing,
* a new load reads the latest version of each employee and writes one new partition,
* no stored row ever changes: the end of a version is the start of the next one, which a view works out.

Each partition also has one row without an employee. It keeps the load's time, and lets a load that starts no
version take the place of an earlier delivery that did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.history import changed_versions, with_validity
from meadowlark.operators.sinks import append_load
from meadowlark.operators.windows import dedup_by_key, latest_by_key
from meadowlark.plans.employees import staff_loads
from meadowlark.workspace import new_workspace

HISTORY_COLUMNS = ["emp_no", "emp_name", "emp_age", "load_no", "valid_from", "valid_to"]
_VALUES = ["emp_name", "emp_age"]
_VERSIONS = "emp_no BIGINT, emp_name STRING, emp_age INT, valid_from TIMESTAMP, load_no INT"


def employee_states(loads: DataFrame) -> DataFrame:
    """One row per load and employee: of several, the smallest by name, then age, NULL last. Rows without an
    employee number are left out. ``valid_from`` is the earliest time of any row of the load."""
    order = [c for v in _VALUES for c in (F.col(v).isNull(), F.col(v))]
    rows = loads.where("emp_no IS NOT NULL").select("load_no", "emp_no", *_VALUES)
    times = loads.groupBy("load_no").agg(F.min("loaded_at").alias("valid_from"))
    return dedup_by_key(rows, ["load_no", "emp_no"], order=order).join(times, "load_no")


class EmployeeHistory:
    """The stored history at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stored(self) -> DataFrame:
        """The versions as stored, without their ends."""
        return self.spark.read.schema(_VERSIONS).parquet(self.path)

    def start(self) -> None:
        """Make the empty table if there is none yet."""
        self.spark.createDataFrame([], _VERSIONS).write.mode("ignore").partitionBy("load_no").parquet(self.path)

    def apply(self, loads: DataFrame) -> None:
        """Add the versions that start in ``loads``: one load, or several in one pass.

        They are compared with the latest stored version before the first of them. A corrected load has to
        come together with all loads after it.
        """
        self.start()
        first = loads.agg(F.min("load_no")).first()[0]
        if first is None:
            return
        columns = ["emp_no", *_VALUES, "valid_from", "load_no"]
        earlier = self.stored().where((F.col("load_no") < first) & F.col("emp_no").isNotNull()).select(*columns)
        latest = latest_by_key(earlier, ["emp_no"], order=["load_no"]).select(*columns)
        states = latest.unionByName(employee_states(loads).select(*columns))
        versions = changed_versions(states, ["emp_no"], _VALUES, "load_no").where(F.col("load_no") >= first)
        marks = loads.groupBy("load_no").agg(F.min("loaded_at").alias("valid_from"))
        append_load(versions.unionByName(marks, allowMissingColumns=True), self.path, "load_no")

    def versions(self) -> DataFrame:
        """Every version with its period; ``valid_to`` is NULL for an employee's latest."""
        kept = self.stored().where("emp_no IS NOT NULL")
        return with_validity(kept, ["emp_no"], "load_no").select(*HISTORY_COLUMNS)


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of all staff loads and return it."""
    history = EmployeeHistory(spark, new_workspace(spark, "employee_history").path("versions"))
    history.apply(staff_loads(spark, tables_dir))
    return history.versions()


EMPLOYEE_HISTORY_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_no, emp_no ORDER BY emp_name NULLS LAST, emp_age NULLS LAST) AS rn
    FROM staff_loads WHERE emp_no IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT *, lag(load_no) OVER w AS before_no, lag(emp_name) OVER w AS before_name, lag(emp_age) OVER w AS before_age
  FROM s WINDOW w AS (PARTITION BY emp_no ORDER BY load_no)),
t AS (SELECT load_no, min(loaded_at) AS valid_from FROM staff_loads GROUP BY load_no)
SELECT emp_no, emp_name, emp_age, load_no, valid_from,
       lead(valid_from) OVER (PARTITION BY emp_no ORDER BY load_no) AS valid_to
FROM p JOIN t USING (load_no)
WHERE before_no IS NULL OR emp_name IS DISTINCT FROM before_name OR emp_age IS DISTINCT FROM before_age"""
