"""What changed from one vendor load to the next: entries and their status, and the sales report.

Vendor loads are whole files, each kept as its own stored version. An entry is a product with a vendor name,
NULL being a name like any other. Sales are summed once per product name; every load's report follows from these
sums and the load's vendor row counts, so the sales are read once however many loads there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.history import beside_previous_load, load_times
from meadowlark.operators.sinks import append_load
from meadowlark.plans.sales import ACTIVE, SALES_BY_PRODUCT_SQL, sales_by_name
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace

ENTRY = ["product_id", "vendor_name"]


def vendor_changes(loads: DataFrame) -> DataFrame:
    """Entries that a load added, removed or gave another status, compared with the load before it.

    An entry's status in a load is ``A`` if any of its rows has it, else the smallest one, else NULL.
    """
    status = F.when(F.bool_or(F.coalesce(F.col("status") == ACTIVE, F.lit(False))), ACTIVE).otherwise(F.min("status"))
    entries = loads.groupBy("load_no", *ENTRY).agg(status.alias("status"))
    times = load_times(loads)
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(~F.col("now.status").eqNullSafe(F.col("before.status")), "status"))
    compared = beside_previous_load(entries, times, ENTRY, ["status"]).withColumn("change", change)
    later = times.join(times.select(F.col("next_load").alias("load_no")), "load_no", "left_semi")  # all but the first
    return compared.where("change IS NOT NULL").join(later, "load_no").select(
        *ENTRY, "load_no", "loaded_at", "change", F.col("before.status").alias("previous_status"), F.col("now.status").alias("status"))


def report_changes(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """The sales report of every vendor load beside that of the load before, one row per load and report key
    that either of them has. Repeated vendor rows multiply sales, as in the report itself."""
    counted = loads.groupBy("load_no", *ENTRY).agg(F.count(F.lit(1)).alias("vendor_rows"))
    compared = beside_previous_load(counted, load_times(loads), ENTRY, ["vendor_rows"])
    now, before = F.col("now.vendor_rows"), F.col("before.vendor_rows")
    return sales_by_name(sales).withColumn("product_id", F.col("product_id").cast("long")).join(compared, "product_id").select(
        "load_no", "product_id", "product_name", "vendor_name",
        (F.col("amount") * before).alias("previous_sales"), (F.col("amount") * now).alias("total_sales"),
        F.coalesce(before, F.lit(0)).alias("previous_vendor_rows"), F.coalesce(now, F.lit(0)).alias("vendor_rows"))


def stored_vendor_loads(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Keep each vendor load as its own version at ``path``; a load stored again takes the place of the old one."""
    rows = read_input(spark, tables_dir, "vendor_loads")
    append_load(rows, path, "load_no")
    return spark.read.schema(rows.schema).parquet(path)


def vendor_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor changes between the stored vendor loads."""
    return vendor_changes(stored_vendor_loads(spark, tables_dir, new_workspace(spark, "vendor_history").path("vendor_loads")))


def sales_report_by_vendor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report before and after each vendor load."""
    return report_changes(read_input(spark, tables_dir, "sale_records"), read_input(spark, tables_dir, "vendor_loads"))


_LOADS = """
  SELECT load_no, min(loaded_at) AS loaded_at, lag(load_no) OVER (ORDER BY load_no) AS before_no
  FROM vendor_loads GROUP BY load_no"""

VENDOR_STATUS_HISTORY_SQL = f"""
WITH l AS ({_LOADS}),
e AS (SELECT load_no, product_id, vendor_name,
             CASE WHEN count(*) FILTER (WHERE status = 'A') > 0 THEN 'A' ELSE min(status) END AS status
      FROM vendor_loads GROUP BY ALL),
k AS (SELECT l.load_no, l.before_no, l.loaded_at, e.product_id, e.vendor_name
      FROM l JOIN e ON e.load_no IN (l.load_no, l.before_no) WHERE l.before_no IS NOT NULL GROUP BY ALL)
SELECT k.product_id, k.vendor_name, k.load_no, k.loaded_at,
       CASE WHEN b.load_no IS NULL THEN 'added' WHEN n.load_no IS NULL THEN 'removed' ELSE 'status' END AS change,
       b.status AS previous_status, n.status AS status
FROM k
LEFT JOIN e n ON n.load_no = k.load_no AND n.product_id = k.product_id AND n.vendor_name IS NOT DISTINCT FROM k.vendor_name
LEFT JOIN e b ON b.load_no = k.before_no AND b.product_id = k.product_id AND b.vendor_name IS NOT DISTINCT FROM k.vendor_name
WHERE n.load_no IS NULL OR b.load_no IS NULL OR n.status IS DISTINCT FROM b.status"""

_REPORTS = SALES_BY_PRODUCT_SQL.split("ORDER BY")[0].replace("vendor_catalog", "vendor_loads") \
    .replace("SELECT s.product_id", "SELECT v.load_no, s.product_id").replace("GROUP BY s.product_id", "GROUP BY v.load_no, s.product_id")

SALES_REPORT_BY_VENDOR_LOAD_SQL = f"""
WITH l AS ({_LOADS}), r AS ({_REPORTS}),
c AS (SELECT load_no, product_id, vendor_name, count(*) AS n FROM vendor_loads GROUP BY ALL),
k AS (SELECT l.load_no, l.before_no, r.product_id, r.product_name, r.vendor_name
      FROM l JOIN r ON r.load_no IN (l.load_no, l.before_no) GROUP BY ALL)
SELECT k.load_no, CAST(k.product_id AS BIGINT) AS product_id, k.product_name, k.vendor_name,
       b.total_sales AS previous_sales, n.total_sales,
       coalesce(cb.n, 0) AS previous_vendor_rows, coalesce(cn.n, 0) AS vendor_rows
FROM k
LEFT JOIN r n ON n.load_no = k.load_no AND n.product_id = k.product_id
  AND n.product_name IS NOT DISTINCT FROM k.product_name AND n.vendor_name IS NOT DISTINCT FROM k.vendor_name
LEFT JOIN r b ON b.load_no = k.before_no AND b.product_id = k.product_id
  AND b.product_name IS NOT DISTINCT FROM k.product_name AND b.vendor_name IS NOT DISTINCT FROM k.vendor_name
LEFT JOIN c cn ON cn.load_no = k.load_no AND cn.product_id = k.product_id AND cn.vendor_name IS NOT DISTINCT FROM k.vendor_name
LEFT JOIN c cb ON cb.load_no = k.before_no AND cb.product_id = k.product_id AND cb.vendor_name IS NOT DISTINCT FROM k.vendor_name"""
