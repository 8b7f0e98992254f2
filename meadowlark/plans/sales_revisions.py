"""How each night's order files changed city sales that had been reported before.

A figure is the sales of a city, order date and currency. The stored table has a partition for each landing date, with
what the orders landed on that date add to every figure they touch. A later night adds its own partition and leaves
the earlier ones alone; a night applied again writes its own partition again. Running totals over a figure's few nights
give its revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.functions.time import utc_date
from meadowlark.operators.quality import expect_or_drop
from meadowlark.operators.sinks import append_load
from meadowlark.plans.retail import JOIN_KEYS, RULES, with_order_time
from meadowlark.sources.tables import read_input
from meadowlark.workspace import new_workspace

FIGURE = ["city", "order_date", "curr"]
_ADDED = "city STRING, order_date DATE, curr STRING, sales BIGINT, quantity BIGINT, landing_date DATE"


def added_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per figure and landing date: summed prices and quantities of the line items that landed."""
    landed = orders.select(*JOIN_KEYS, "order_number", "order_datetime", "ordered_products", utc_date("landed_at").alias("landing_date"))
    placed = with_order_time(expect_or_drop(landed, RULES).join(customers.select(*JOIN_KEYS, "city"), JOIN_KEYS, "left"))
    items = placed.select("city", "order_date", "landing_date", F.explode("ordered_products").alias("item"))
    return items.groupBy("city", "order_date", F.col("item.curr").alias("curr"), "landing_date").agg(
        F.sum("item.price").alias("sales"), F.sum("item.qty").alias("quantity"))


class SalesRevisions:
    """The stored additions at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def apply(self, orders: DataFrame, customers: DataFrame) -> None:
        """Add the orders of one or more landing dates, each date whole. Orders keep the city that their customer
        has now, also when customers change later."""
        append_load(added_sales(orders, customers), self.path, "landing_date")

    def revisions(self) -> DataFrame:
        """Each figure after every night that added to it, beside what was reported before."""
        stored = self.spark.read.schema(_ADDED).parquet(self.path)
        nights = Window.partitionBy(*FIGURE).orderBy("landing_date")
        upto, before = nights.rowsBetween(Window.unboundedPreceding, 0), nights.rowsBetween(Window.unboundedPreceding, -1)
        return stored.select(
            *FIGURE, "landing_date", F.row_number().over(nights).cast("bigint").alias("revision"),
            F.sum("sales").over(before).alias("previous_sales"), F.sum("sales").over(upto).alias("sales"),
            F.sum("quantity").over(before).alias("previous_quantity"), F.sum("quantity").over(upto).alias("quantity"))


def city_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store what every night of the order drops added, and return all revisions."""
    history = SalesRevisions(spark, new_workspace(spark, "sales_revisions").path("added"))
    history.apply(read_input(spark, tables_dir, "order_drops"), read_input(spark, tables_dir, "shop_customers"))
    return history.revisions()


CITY_SALES_REVISIONS_SQL = r"""
WITH j AS (
  SELECT c.city, CAST(timezone('UTC', o.landed_at) AS DATE) AS landing_date, unnest(o.ordered_products) AS item,
         CASE WHEN regexp_full_match(o.order_datetime, '[0-9]+(\.[0-9]+)?')
              THEN CAST(timezone('UTC', to_timestamp(CAST(regexp_extract(o.order_datetime, '^([0-9]+)', 1) AS BIGINT))) AS DATE)
              END AS order_date
  FROM order_drops o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id AND c.customer_name = o.customer_name
  WHERE o.order_number IS NOT NULL),
a AS (SELECT city, order_date, item.curr AS curr, landing_date, sum(item.price) AS sales, sum(item.qty) AS quantity FROM j GROUP BY ALL),
r AS (SELECT city, order_date, curr, landing_date, row_number() OVER w AS revision,
             CAST(sum(sales) OVER w AS BIGINT) AS sales, CAST(sum(quantity) OVER w AS BIGINT) AS quantity
      FROM a WINDOW w AS (PARTITION BY city, order_date, curr ORDER BY landing_date))
SELECT city, order_date, curr, landing_date, revision, lag(sales) OVER w AS previous_sales, sales,
       lag(quantity) OVER w AS previous_quantity, quantity
FROM r WINDOW w AS (PARTITION BY city, order_date, curr ORDER BY landing_date)"""
