"""How customers behave over time: who comes back, what is bought together, and whom to reward or win back.

Repeated orders, resent files and repeated customer rows don't change any figure here: months, items and orders
are counted once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.functions.time import epoch_text_to_date
from meadowlark.operators.windows import running_total
from meadowlark.plans.retail import CLEAN_ORDERS_SQL
from meadowlark.sources.tables import read_input

#: Orders with more distinct items than this are paired in blocks of about this many.
ITEMS_TOGETHER = 500


def customer_retention(silver: DataFrame) -> DataFrame:
    """Per month of first order and month of order: the cohort's customers with an order, its size, and their share.

    A customer's months are few, so they meet in one row and need no second shuffle.
    """
    orders = silver.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    month = F.trunc("order_date", "month")
    months = orders.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
    counts = active.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where("cohort_month = order_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"))


def order_contents(orders: DataFrame) -> DataFrame:
    """The distinct items of each numbered order, over all its records."""
    items = orders.where("order_number IS NOT NULL").select("order_number", F.explode("ordered_products.id").alias("item"))
    return items.where("item IS NOT NULL").distinct()


def item_pairs(contents: DataFrame, together: int = ITEMS_TOGETHER) -> DataFrame:
    """Every two items of an order as ``item_a < item_b``, once per order.

    An order's items are paired inside one array. Items of a very large order are dealt to blocks first; each
    two of its blocks are paired on their own, so no task holds them all and no pair is lost.
    """
    large = contents.groupBy("order_number").count().where(F.col("count") > together) \
        .select("order_number", F.ceil(F.col("count") / together).cast("int").alias("blocks"))
    in_array = contents.join(large, "order_number", "left_anti").groupBy("order_number").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    inside = in_array.select(F.posexplode("items").alias("n", "item_a"), "items").select(
        "item_a", F.explode(F.expr("slice(items, n + 2, size(items))")).alias("item_b"))
    dealt = contents.join(large, "order_number").withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    blocks = dealt.groupBy("order_number", "block").agg(F.collect_set("item").alias("items"))
    others = blocks.select("order_number", F.col("block").alias("other"), F.col("items").alias("other_items"))
    across = blocks.join(others, "order_number").where("block <= other").select(
        "block", "other", "other_items", F.explode("items").alias("x")).select(
        "block", "other", "x", F.explode("other_items").alias("y")).where("block < other OR x < y")
    return inside.unionByName(across.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")))


def bought_together(orders: DataFrame) -> DataFrame:
    """Item pairs that share an order: how many hold both, how many hold each, and how much more often than by
    chance they meet (``lift``)."""
    contents = order_contents(orders)
    n = contents.agg(F.count_distinct("order_number")).first()[0]
    held = contents.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    pairs = item_pairs(contents).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_amounts(orders: DataFrame) -> DataFrame:
    """Each order's date and its amount per currency. An order written or sent several times counts once, with
    its earliest date and its greatest amount; NULL prices count 0."""
    dated = orders.select("customer_id", "order_number", epoch_text_to_date("order_datetime").alias("order_date"), "ordered_products") \
        .where("customer_id IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL")
    each = dated.withColumn("curr", F.explode_outer(F.expr("filter(array_distinct(ordered_products.curr), c -> c IS NOT NULL)")))
    amount = F.expr("aggregate(filter(ordered_products, x -> x.curr = curr), 0L, (a, x) -> a + coalesce(x.price, 0L))")
    key = ["customer_id", "order_number"]
    found = each.withColumn("amount", amount).groupBy(*key, "curr").agg(F.min("order_date").alias("order_date"), F.max("amount").alias("amount"))
    return found.withColumn("order_date", F.min("order_date").over(Window.partitionBy(*key))).where("curr IS NOT NULL")


def value_scores(orders: DataFrame) -> DataFrame:
    """Customers per currency with their last order date, number of orders and sales, each rated from 1 to 5 by the
    share of customers with a smaller value.

    Customers are counted per value first, and running totals over the values give the shares: a currency that
    most customers use isn't ranked by one task.
    """
    figures = {"recency": F.unix_date("last_order_date"), "frequency": F.col("orders"), "sales": F.col("sales")}
    customers = order_amounts(orders).groupBy("customer_id", "curr").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("sales"))
    rated = F.inline(F.array(*[F.struct(F.lit(k).alias("figure"), v.cast("long").alias("value")) for k, v in figures.items()]))
    counts = customers.select("curr", rated).groupBy("curr", "figure", "value").agg(F.count(F.lit(1)).alias("n"))
    smaller = running_total(counts, ["curr", "figure"], ["value"], "n", "upto")
    sizes = customers.groupBy("curr").agg(F.count(F.lit(1)).alias("size"))
    score = (1 + F.floor(5 * (F.col("upto") - F.col("n")) / F.col("size"))).cast("int")
    scores = smaller.join(sizes, "curr").select("curr", "figure", "value", score.alias("score"))
    for name, value in figures.items():
        of_figure = scores.where(F.col("figure") == name).select("curr", F.col("value").alias("__value"), F.col("score").alias(f"{name}_score"))
        customers = customers.withColumn("__value", value.cast("long")).join(of_figure, ["curr", "__value"]).drop("__value")
    return customers.select("customer_id", "curr", "last_order_date", "orders", "sales", *[f"{k}_score" for k in figures])


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the stored order drops, scored by how recently, how often and for how much they order."""
    return value_scores(read_input(spark, tables_dir, "order_drops"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items bought together in the stored order drops."""
    return bought_together(read_input(spark, tables_dir, "order_drops"))


CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
           FROM ({CLEAN_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, order_month, count(*) AS customers, cohort_size, count(*) / cohort_size AS share
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, order_month, cohort_size"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_number, item.id AS item
           FROM (SELECT order_number, unnest(ordered_products) AS item FROM order_drops WHERE order_number IS NOT NULL)
           WHERE item.id IS NOT NULL),
h AS (SELECT item, count(*) AS n FROM i GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
      FROM i a JOIN i b ON a.order_number = b.order_number AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_number) FROM i) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN h a ON a.item = item_a JOIN h b ON b.item = item_b"""

CUSTOMER_VALUE_SCORES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row_no, customer_id, order_number, ordered_products,
                  CAST(timezone('UTC', to_timestamp(CAST(regexp_extract(order_datetime, '^([0-9]+)', 1) AS BIGINT))) AS DATE) AS day
           FROM order_drops
           WHERE customer_id IS NOT NULL AND order_number IS NOT NULL AND regexp_full_match(order_datetime, '[0-9]+(\.[0-9]+)?')),
t AS (SELECT customer_id, order_number, min(day) AS day FROM d GROUP BY ALL),
i AS (SELECT row_no, customer_id, order_number, item.curr AS curr, sum(coalesce(item.price, 0)) AS amount
      FROM (SELECT *, unnest(ordered_products) AS item FROM d) WHERE item.curr IS NOT NULL GROUP BY ALL),
o AS (SELECT customer_id, order_number, curr, max(amount) AS amount FROM i GROUP BY ALL),
c AS (SELECT customer_id, curr, max(day) AS last_order_date, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS sales
      FROM o JOIN t USING (customer_id, order_number) GROUP BY ALL)
SELECT *,
       CAST(1 + 5 * (rank() OVER (PARTITION BY curr ORDER BY last_order_date) - 1) // count(*) OVER (PARTITION BY curr) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY curr ORDER BY orders) - 1) // count(*) OVER (PARTITION BY curr) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY curr ORDER BY sales) - 1) // count(*) OVER (PARTITION BY curr) AS INTEGER) AS sales_score
FROM c"""
