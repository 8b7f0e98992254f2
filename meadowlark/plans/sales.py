"""Sales reporting: typed sales, vendor enrichment and totals per product and vendor.

Inputs are a sales extract (``product_id``, ``product_name``, ``sale_amount`` as text) and a vendor
list (``product_id``, ``vendor_name``, ``status``). The amount is read leniently: text that is not a
number becomes NULL and the row stays. Each sale pairs with every vendor row of its product, so
repeated vendor rows multiply sales and products without a vendor row drop out; status plays no
part unless a variant filters on it.

Plan shape of the report. Sales are first summed per ``(product_id, product_name)``; the map-side
partial aggregate collapses even a product holding a large share of all rows before anything is
shuffled. Only those per-name sums meet the vendor list, which the planner broadcasts
while it is small, and a second small aggregate sums them per vendor name. Summing per name first and then
once per vendor row gives the same total as summing every (sale, vendor row) pair.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.functions.numbers import is_rejected_number, lenient_double
from meadowlark.operators.aggregates import repeated_keys, row_count, value_counts
from meadowlark.operators.catalog import CachedLookup, list_tables, namespace_publish, table_profile, view_model
from meadowlark.operators.joins import join_inner
from meadowlark.operators.ordering import sort_desc, top_k
from meadowlark.operators.sinks import (
    bucketed_write,
    csv_write,
    read_csv_back,
    table_create_or_replace,
    table_overwrite,
)
from meadowlark.sources.files import read_csv_inferred
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace

LOG = logging.getLogger(__name__)
# Equal totals are ordered by the report key, so previews and written files are reproducible.
REPORT_KEY = ("product_id", "product_name", "vendor_name")
REPORT_SCHEMA = "product_id INT, product_name STRING, vendor_name STRING, total_sales DOUBLE"
ACTIVE = "A"
#: Text in both inputs, even where every value looks like a number.
NAMES = ("product_name", "vendor_name", "status")

# ---------------------------------------------------------------------------------------------
# Transforms
# ---------------------------------------------------------------------------------------------


def typed_sales(sales: DataFrame) -> DataFrame:
    """Sales with ``sale_amount`` read leniently as DOUBLE; no row is dropped."""
    return sales.select(
        F.col("product_id").try_cast("int").alias("product_id"),
        F.col("product_name").cast("string").alias("product_name"),
        lenient_double("sale_amount").alias("sale_amount"),
    )


def rejected_amounts(sales: DataFrame) -> DataFrame:
    """Sales rows whose amount text is present but not a number, with the original text."""
    return sales.where(is_rejected_number("sale_amount")).select(
        F.col("product_id").try_cast("int").alias("product_id"), "product_name",
        F.col("sale_amount").cast("string").alias("sale_amount"),
    )


def vendor_columns(vendors: DataFrame) -> DataFrame:
    """Vendor rows with their columns typed."""
    return vendors.select(
        F.col("product_id").try_cast("int").alias("product_id"),
        F.col("vendor_name").cast("string").alias("vendor_name"),
        F.col("status").cast("string").alias("status"),
    )


def active_vendor_rows(vendors: DataFrame) -> DataFrame:
    """Vendor rows whose status is exactly ``A`` (case and spaces matter; NULL is not active)."""
    return vendor_columns(vendors).where(F.col("status") == F.lit(ACTIVE))


def sales_vendor_pairs(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every sale paired with each vendor row of its product (NULL ids never pair)."""
    return join_inner(typed_sales(sales), vendor_columns(vendors), ["product_id"]).select(
        "product_id", "product_name", "sale_amount", "vendor_name", "status"
    )


def sales_by_name(sales: DataFrame) -> DataFrame:
    """The summed ``amount`` of each product name; sales without a product are left out."""
    return (
        typed_sales(sales).where(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name").agg(F.sum("sale_amount").alias("amount"))
    )


def sales_report(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Total sales per (product_id, product_name, vendor_name), largest first, NaN first, NULL last.

    ``total_sales`` skips NULL amounts, is NULL when no amount is numeric and NaN if any is NaN.
    """
    vendor_names = vendor_columns(vendors).select("product_id", "vendor_name")
    paired = join_inner(sales_by_name(sales), vendor_names, ["product_id"])
    report = paired.groupBy("product_id", "product_name", "vendor_name").agg(F.sum("amount").alias("total_sales"))
    return sort_desc(report, "total_sales", REPORT_KEY)


def sales_without_vendor(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Products that sell but have no vendor row: sale rows and lenient total per product."""
    per_product = (
        typed_sales(sales).where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("sale_amount").alias("total_sales"))
    )
    vendor_ids = vendor_columns(vendors).select("product_id").distinct()
    return per_product.join(vendor_ids, ["product_id"], "left_anti")


def top_products(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest report rows (NaN above every number, NULL below)."""
    return top_k(report, [F.col("total_sales").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in REPORT_KEY]], k)


def vendor_status_counts(vendors: DataFrame) -> DataFrame:
    """Vendor rows per status value as written; NULL forms its own row."""
    return value_counts(vendor_columns(vendors), "status", "vendor_rows")


def vendor_duplicate_products(vendors: DataFrame) -> DataFrame:
    """Products with several vendor rows, and how many distinct (name, status) pairs they hold."""
    return repeated_keys(vendor_columns(vendors), ["product_id"], ["vendor_name", "status"],
                         "vendor_rows", "distinct_rows", null_safe=True)


def vendor_name_variants(vendors: DataFrame) -> DataFrame:
    """Vendor names that agree once trimmed and lower-cased but are written in several ways: one
    vendor split into several names, each a separate row of the sales report."""
    rows = vendor_columns(vendors).where(F.col("vendor_name").isNotNull())
    return (
        rows.groupBy(F.lower(F.trim("vendor_name")).alias("normalized_name"))
        .agg(F.count_distinct("vendor_name").alias("spellings"), F.count(F.lit(1)).alias("vendor_rows"))
        .where(F.col("spellings") >= 2)
    )


def product_name_variants(sales: DataFrame) -> DataFrame:
    """Products sold under names that agree once trimmed and lower-cased but are written several
    ways; each spelling becomes its own row of the sales report."""
    rows = sales.select(F.col("product_id").try_cast("int").alias("product_id"), "product_name") \
        .where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return (
        rows.groupBy("product_id", F.lower(F.trim("product_name")).alias("normalized_name"))
        .agg(F.count_distinct("product_name").alias("spellings"), F.count(F.lit(1)).alias("sale_rows"))
        .where(F.col("spellings") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def sales_report_job(spark: SparkSession, sales_csv: str, vendors_csv: str, output_dir: str) -> DataFrame:
    """Read both CSV inputs (header, inferred types), write the report as CSV replacing
    ``output_dir``, and return the written report in order."""
    report = sales_report(read_csv_inferred(spark, sales_csv, text_columns=NAMES),
                          read_csv_inferred(spark, vendors_csv, text_columns=NAMES))
    csv_write(report, output_dir)
    return sort_desc(read_csv_back(spark, output_dir, REPORT_SCHEMA), "total_sales", REPORT_KEY)


def sales_report_tables_job(spark: SparkSession, sales_csv: str, vendors_csv: str, output_dir: str,
                            database: str) -> DataFrame:
    """Load both CSV inputs into zstd tables ``sales_bucket`` and ``vendor_bucket`` (replacing
    them), then report from the stored tables only and write the report as CSV."""
    sales_table, vendor_table = f"{database}.sales_bucket", f"{database}.vendor_bucket"
    table_create_or_replace(spark, typed_sales(read_csv_inferred(spark, sales_csv, text_columns=NAMES)), sales_table)
    table_create_or_replace(spark, vendor_columns(read_csv_inferred(spark, vendors_csv, text_columns=NAMES)), vendor_table)
    report = sales_report(spark.table(sales_table), spark.table(vendor_table))
    csv_write(report, output_dir)
    return sort_desc(read_csv_back(spark, output_dir, REPORT_SCHEMA), "total_sales", REPORT_KEY)


def sales_by_active_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report counting only active vendor rows."""
    return sales_report(read_input(spark, tables_dir, "sale_records"),
                        active_vendor_rows(read_input(spark, tables_dir, "vendor_catalog")))


def sales_by_product_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where exact duplicate vendor rows count once."""
    vendors = vendor_columns(read_input(spark, tables_dir, "vendor_catalog")).distinct()
    return sales_report(read_input(spark, tables_dir, "sale_records"), vendors)


def top_selling_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The report's ``k`` largest rows, as its preview shows them."""
    report = sales_report(read_input(spark, tables_dir, "sale_records"), read_input(spark, tables_dir, "vendor_catalog"))
    return top_products(report, k)


def sales_vendor_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sale paired with each vendor row of its product."""
    return sales_vendor_pairs(read_input(spark, tables_dir, "sale_records"), read_input(spark, tables_dir, "vendor_catalog"))


def sales_without_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling products without a vendor row, from the stored tables."""
    return sales_without_vendor(read_input(spark, tables_dir, "sale_records"), read_input(spark, tables_dir, "vendor_catalog"))


def sales_typed_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store the typed sales table (replacing schema and rows) and return its rows."""
    database = database or new_workspace(spark, "sales_typed").database
    name = f"{database}.sales_typed"
    table_create_or_replace(spark, typed_sales(read_input(spark, tables_dir, "sale_records")), name)
    return spark.table(name)


def sale_amount_rejects(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store the typed sales table and, beside it, a quarantine table of the rows whose amount text
    could not be read; return the quarantined rows."""
    database = database or new_workspace(spark, "sales_rejects").database
    sales_typed_load(spark, tables_dir, database)
    name = f"{database}.sales_rejects"
    table_overwrite(rejected_amounts(read_input(spark, tables_dir, "sale_records")), name)
    return spark.table(name)


def bucketed_sales_vendor_join(spark: SparkSession, tables_dir: str, buckets: int = 4,
                               database: str | None = None) -> DataFrame:
    """Store sales and vendors bucketed on ``product_id`` and join the stored tables.

    Both sides carry the same bucketing, so the sort-merge join reads matching buckets with no
    exchange on either side.
    """
    database = database or new_workspace(spark, "sales_bucketed").database
    sales_t, vendors_t = f"{database}.sales_bucketed", f"{database}.vendors_bucketed"
    bucketed_write(typed_sales(read_input(spark, tables_dir, "sale_records")), sales_t, buckets, ["product_id"])
    bucketed_write(vendor_columns(read_input(spark, tables_dir, "vendor_catalog")), vendors_t, buckets, ["product_id"])
    sales, vendors = spark.table(sales_t), spark.table(vendors_t)
    return sales.hint("merge").join(vendors, ["product_id"], "inner").select(
        "product_id", "product_name", "sale_amount", "vendor_name", "status"
    )


def vendor_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts of the stored vendor table."""
    return vendor_status_counts(read_input(spark, tables_dir, "vendor_catalog"))


def vendor_duplicate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated products of the stored vendor table."""
    return vendor_duplicate_products(read_input(spark, tables_dir, "vendor_catalog"))


def vendor_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor name spellings of the stored vendor table."""
    return vendor_name_variants(read_input(spark, tables_dir, "vendor_catalog"))


def product_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product name spellings of the stored sales table."""
    return product_name_variants(read_input(spark, tables_dir, "sale_records"))


def active_vendor_lookup(spark: SparkSession, tables_dir: str) -> CachedLookup:
    """A cached lookup of active vendor rows with count, JSON export and refresh."""
    return CachedLookup(lambda: active_vendor_rows(read_input(spark, tables_dir, "vendor_catalog")))


def active_vendors(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Serve the active vendor rows from a cached lookup: report their count and whether any exist,
    export them as JSON records (NULL fields kept), and return the cached rows."""
    lookup = active_vendor_lookup(spark, tables_dir)
    rows = lookup.get()
    summary = lookup.summary().first()
    export_dir = export_dir or new_workspace(spark, "active_vendors").path("export")
    lookup.export_json().write.mode("overwrite").text(export_dir)
    LOG.info("active vendor rows: %s, any: %s; exported to %s", summary.n, summary.has_data, export_dir)
    return rows


def active_vendor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vendor rows counted, and whether any exist; one row even when empty."""
    return row_count(active_vendor_rows(read_input(spark, tables_dir, "vendor_catalog")))


def sales_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema of each loaded input: column name, type and position."""
    return table_profile({name: read_input(spark, tables_dir, name) for name in ("sale_records", "vendor_catalog")}, spark)


def published_tables(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish typed sales and vendors as ``sales_bucket`` and ``vendor_bucket`` in a fresh
    namespace, then list that namespace."""
    ws = new_workspace(spark, "sales_tables")
    namespace = namespace or ws.database
    table_create_or_replace(spark, typed_sales(read_input(spark, tables_dir, "sale_records")), f"{namespace}.sales_bucket")
    table_create_or_replace(spark, vendor_columns(read_input(spark, tables_dir, "vendor_catalog")), f"{namespace}.vendor_bucket")
    return list_tables(spark, namespace)


def publish_vendors(spark: SparkSession, tables_dir: str, alias: str = "vendors",
                    custom_schema: str | None = None, default_schema: str | None = None) -> DataFrame:
    """Publish the vendor list under the resolved schema and alias; return the rows read back.

    Without ``custom_schema`` the run's own schema is the default; a custom name is trimmed.
    """
    ws = new_workspace(spark, "vendor_publish")
    default_schema = default_schema or ws.database
    location = None if custom_schema is None else ws.path("published")
    name = namespace_publish(spark, vendor_columns(read_input(spark, tables_dir, "vendor_catalog")), alias,
                             custom_schema, default_schema, location)
    return spark.table(name)


def active_vendor_view(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store the vendor table and publish the active-vendor query over it as a persistent view."""
    database = database or new_workspace(spark, "vendor_view").database
    table_overwrite(vendor_columns(read_input(spark, tables_dir, "vendor_catalog")), f"{database}.vendors")
    return view_model(spark, f"{database}.active_vendors",
                      f"SELECT product_id, vendor_name, status FROM {database}.vendors WHERE status = '{ACTIVE}'")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables, used by the tests.
# ---------------------------------------------------------------------------------------------

_LENIENT_SALES = r"""
  SELECT product_id, product_name,
         CASE WHEN regexp_full_match(trim(sale_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR trim(sale_amount) = 'NaN'
              THEN CAST(trim(sale_amount) AS DOUBLE) END AS sale_amount
  FROM sale_records"""

TYPED_SALES_SQL = _LENIENT_SALES

SALE_AMOUNT_REJECTS_SQL = f"""
WITH typed AS ({_LENIENT_SALES.replace('product_name,', 'product_name, sale_amount AS raw_amount,')})
SELECT product_id, product_name, raw_amount AS sale_amount FROM typed
WHERE raw_amount IS NOT NULL AND sale_amount IS NULL"""

SALES_VENDOR_JOIN_SQL = f"""
WITH s AS ({_LENIENT_SALES})
SELECT s.product_id, s.product_name, s.sale_amount, v.vendor_name, v.status
FROM s JOIN vendor_catalog v ON s.product_id = v.product_id"""

SALES_BY_PRODUCT_SQL = f"""
WITH s AS ({_LENIENT_SALES})
SELECT s.product_id, s.product_name, v.vendor_name, SUM(s.sale_amount) AS total_sales
FROM s JOIN vendor_catalog v ON s.product_id = v.product_id
GROUP BY s.product_id, s.product_name, v.vendor_name
ORDER BY total_sales DESC NULLS LAST"""

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT * FROM ({SALES_BY_PRODUCT_SQL})
ORDER BY total_sales DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST, vendor_name NULLS LAST
LIMIT 20"""

SALES_BY_ACTIVE_VENDOR_SQL = f"""
WITH s AS ({_LENIENT_SALES})
SELECT s.product_id, s.product_name, v.vendor_name, SUM(s.sale_amount) AS total_sales
FROM s JOIN (SELECT * FROM vendor_catalog WHERE status = 'A') v ON s.product_id = v.product_id
GROUP BY s.product_id, s.product_name, v.vendor_name
ORDER BY total_sales DESC NULLS LAST"""

SALES_BY_PRODUCT_DISTINCT_VENDORS_SQL = f"""
WITH s AS ({_LENIENT_SALES})
SELECT s.product_id, s.product_name, v.vendor_name, SUM(s.sale_amount) AS total_sales
FROM s JOIN (SELECT DISTINCT product_id, vendor_name, status FROM vendor_catalog) v ON s.product_id = v.product_id
GROUP BY s.product_id, s.product_name, v.vendor_name
ORDER BY total_sales DESC NULLS LAST"""

SALES_WITHOUT_VENDOR_SQL = f"""
WITH s AS ({_LENIENT_SALES})
SELECT product_id, COUNT(*) AS sale_rows, SUM(sale_amount) AS total_sales
FROM s WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_catalog v WHERE v.product_id = s.product_id)
GROUP BY product_id"""

VENDOR_STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS vendor_rows FROM vendor_catalog GROUP BY status"

ACTIVE_VENDORS_SQL = "SELECT product_id, vendor_name, status FROM vendor_catalog WHERE status = 'A'"

ACTIVE_VENDOR_COUNT_SQL = """
SELECT COUNT(*) AS n, COUNT(*) > 0 AS has_data FROM vendor_catalog WHERE status = 'A'"""

VENDOR_DUPLICATE_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS vendor_rows,
       COUNT(DISTINCT {'n': vendor_name, 's': status}) AS distinct_rows
FROM vendor_catalog GROUP BY product_id HAVING COUNT(*) >= 2"""

VENDOR_NAME_VARIANTS_SQL = """
SELECT lower(trim(vendor_name)) AS normalized_name, COUNT(DISTINCT vendor_name) AS spellings, COUNT(*) AS vendor_rows
FROM vendor_catalog WHERE vendor_name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT vendor_name) >= 2"""

TABLE_PROFILE_SQL = """
SELECT table_name, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS ordinal
FROM information_schema.columns WHERE table_name IN ('sale_records', 'vendor_catalog')"""

PRODUCT_NAME_VARIANTS_SQL = """
SELECT product_id, lower(trim(product_name)) AS normalized_name, COUNT(DISTINCT product_name) AS spellings,
       COUNT(*) AS sale_rows
FROM sale_records WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT product_name) >= 2"""
