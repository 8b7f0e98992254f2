"""Items to recommend to each customer: those that customers with the same items ordered.

Two items are as similar as the share of customers having both among those having at least one of them. A customer's
candidates are the items similar to any of theirs, each rated by the greatest similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.plans.customers import item_pairs
from meadowlark.sources.tables import read_input
from meadowlark.workspace import written_once

#: Candidates of a customer with more rows than this are dealt to parts of about this many.
CANDIDATES_TOGETHER = 50_000


def items_of_customers(orders: DataFrame) -> DataFrame:
    """The distinct items of each customer, over all their orders."""
    items = orders.where("customer_id IS NOT NULL").select("customer_id", F.explode("ordered_products.id").alias("item"))
    return items.where("item IS NOT NULL").distinct()


def similar_items(held: DataFrame) -> DataFrame:
    """Every item with each item that shares a customer with it, and their similarity."""
    customers = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(held.select(F.col("customer_id").alias("order_number"), "item"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both"))
    for side in "ab":
        both = both.join(customers.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    similarity = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    ways = [F.struct(F.col(f"item_{x}").alias("item"), F.col(f"item_{y}").alias("other")) for x, y in ("ab", "ba")]
    return both.select(F.inline(F.array(*ways)), similarity.alias("similarity"))


def recommendations(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best candidates of each customer, best first, ties by item, with the customer's item that led to them.

    Of the items most similar to one of a customer's m items, at most m - 1 are theirs already and k - 1 rank above
    a recommended one. So the first k + m - 1 hold all that this item can lead to. At least k of them are new, so
    nothing less similar than the last of them can be recommended, whichever of the customer's items leads to it.
    Only rows within both bounds are joined.

    They are dealt by customer before they are grouped: rows pass from the join to the shuffle without a sort for partial
    results, and the task that groups a customer's candidates cuts them to the best ``k``.
    """
    held = written_once(items_of_customers(orders))
    by_similarity = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    nearest = similar_items(held).withColumn("place", F.row_number().over(by_similarity))
    last = k + F.col("m") - 1
    sizes = held.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"))
    bounds = held.join(sizes, "customer_id").join(nearest, "item").where(F.col("place") == last) \
        .groupBy("customer_id").agg(F.max("similarity").alias("least"))
    parts = F.ceil(F.col("m") * last / CANDIDATES_TOGETHER)
    wanted = held.join(sizes.join(bounds, "customer_id", "left").withColumn("parts", parts), "customer_id")
    led_to = wanted.join(nearest, "item").where((F.col("place") <= last) & (F.col("similarity") >= F.coalesce("least", F.lit(0.0))))
    # An own item has no similarity, which sorts before all others.
    own = wanted.select("customer_id", "parts", F.col("item").alias("other"), F.lit(None).cast("double").alias("similarity"), "item")
    dealt = led_to.select(*own.columns).unionByName(own).select(
        "customer_id", F.pmod(F.xxhash64("other"), "parts").alias("part"), "other", (-F.col("similarity")).alias("below"), "item")
    best = dealt.repartition("customer_id", "part").groupBy("customer_id", "part", "other").agg(
        F.min(F.struct("below", "item")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("best.below", "other"))
    return best.where("best.below IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "customer_id", "rank", F.col("other").alias("item_id"), F.col("best.item").alias("because_item"),
        (-F.col("best.below")).alias("similarity"))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for each customer of the stored order drops."""
    return recommendations(read_input(spark, tables_dir, "order_drops"))


ITEM_RECOMMENDATIONS_SQL = """
WITH h AS (SELECT DISTINCT customer_id, item.id AS item
           FROM (SELECT customer_id, unnest(ordered_products) AS item FROM order_drops WHERE customer_id IS NOT NULL)
           WHERE item.id IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM h GROUP BY item),
p AS (SELECT a.item AS item, b.item AS other, count(*) AS both_n
      FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.item <> b.item GROUP BY ALL),
s AS (SELECT p.item, other, both_n / (a.n + b.n - both_n) AS similarity
      FROM p JOIN n a ON a.item = p.item JOIN n b ON b.item = other),
c AS (SELECT customer_id, other, h.item, similarity,
             row_number() OVER (PARTITION BY customer_id, other ORDER BY similarity DESC, h.item) AS rn
      FROM h JOIN s ON s.item = h.item
      WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.customer_id = h.customer_id AND o.item = s.other))
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other AS item_id, item AS because_item, similarity
FROM c WHERE rn = 1 QUALIFY rank <= 10"""
