"""Tests of the keys that the jobs join and merge on: never NULL, never repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.aggregates import key_tests
from meadowlark.plans.employees import CURATE_EMPLOYEES_REPLAY_SQL, curate_employees_replay, staff_loads
from meadowlark.sources.tables import read_input

KEYS = {
    "vendor_catalog": ["product_id"],
    "shop_customers": ["customer_id", "customer_name"],
    "order_drops": ["order_number"],
    "staff_staging": ["emp_no"],
    "staff_curated": ["emp_no"],
}


def table_key_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tests of every key, over the stored inputs, the newest staff load and the curated staff table."""
    staff = staff_loads(spark, tables_dir)
    newest = staff.agg(F.max("load_no")).first()[0]
    tables = {
        **{name: read_input(spark, tables_dir, name) for name in ("vendor_catalog", "shop_customers", "order_drops")},
        "staff_staging": staff.where(F.col("load_no") == F.lit(newest)),
        "staff_curated": curate_employees_replay(spark, tables_dir),
    }
    return reduce(DataFrame.unionByName, [key_tests(tables[name], name, keys) for name, keys in KEYS.items()])


def _both(name: str, rows: str, keys: list[str]) -> str:
    missing = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{name}' AS table_name, 'not_null' AS test, count(*) AS failures, count(*) = 0 AS passed FROM {rows} WHERE {missing}
UNION ALL
SELECT '{name}', 'unique', count(*), count(*) = 0
FROM (SELECT 1 FROM {rows} WHERE NOT ({missing}) GROUP BY {", ".join(keys)} HAVING count(*) > 1)"""


_ROWS = {"staff_staging": "(SELECT * FROM staff_loads WHERE load_no = (SELECT max(load_no) FROM staff_loads))",
         "staff_curated": f"({CURATE_EMPLOYEES_REPLAY_SQL})"}

TABLE_KEY_TESTS_SQL = " UNION ALL ".join(_both(name, _ROWS.get(name, name), keys) for name, keys in KEYS.items())
