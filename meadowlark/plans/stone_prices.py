"""What each stone should cost by its other properties, to price stones that have no price and to find odd prices.

The logarithm of the price is learned by linear regression from the logarithm of the carat, the grades of cut, colour
and clarity, and the depth. Stones are dealt to folds by their id, and each fold is priced by a model of the other
folds: no stone's own price takes part in its estimate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.functions.numbers import lenient_double
from meadowlark.sources.tables import read_input

FOLDS = 2
#: The grades in use, from best to worst. Any other text counts as an unknown grade.
GRADES = {
    "cut": ["ideal", "premium", "very good", "good", "fair"],
    "color": ["d", "e", "f", "g", "h", "i", "j", "k", "l", "m"],
    "clarity": ["fl", "if", "vvs1", "vvs2", "vs1", "vs2", "si1", "si2", "i1", "i2", "i3"],
}
USUAL_DEPTH = 62.0


def stone_price(text: Column) -> Column:
    """A whole number above 0, surrounding spaces ignored; else NULL."""
    number = F.when(F.trim(text).rlike(r"^\+?[0-9]+$"), F.trim(text).try_cast("bigint"))
    return F.when(number > 0, number)


def priced_features(stones: DataFrame) -> DataFrame:
    """Each stone's id, price, fold and features; ``size`` is NULL where the carat isn't a number above 0."""
    carat = lenient_double("carat")
    depth = lenient_double("depth")
    known_depth = F.when(depth.between(40, 80), depth - USUAL_DEPTH)
    grades = {f"{column}_{grade}": F.coalesce(F.lower(F.trim(column)) == grade, F.lit(False)).cast("double")
              for column, names in GRADES.items() for grade in names}
    return stones.select(
        "stone_id", stone_price(F.col("price")).alias("price"), F.pmod(F.xxhash64("stone_id"), F.lit(FOLDS)).alias("fold"),
        F.when((carat > 0) & (carat < float("inf")), F.log(carat)).alias("size"),
        F.coalesce(known_depth, F.lit(0.0)).alias("depth"), *[c.alias(name) for name, c in grades.items()])


def price_estimates(stones: DataFrame) -> DataFrame:
    """Every stone with its price and its estimate, which is NULL without a carat or where no other stone has a price."""
    rows = priced_features(stones)
    inputs = [c for c in rows.columns if c not in ("stone_id", "price", "fold")]
    sized = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows.where("size IS NOT NULL"))
    priced = sized.where("price IS NOT NULL").withColumn("log_price", F.log("price"))
    bounds = {r.fold: r for r in priced.groupBy("fold").agg(F.min("log_price").alias("low"), F.max("log_price").alias("high")).collect()}
    parts = [rows.where("size IS NULL").select("stone_id", "price", F.lit(None).cast("double").alias("estimated_price"))]
    regression = LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_estimate", regParam=1e-4, solver="normal")
    for fold in range(FOLDS):
        own = sized.where(F.col("fold") == fold)
        others = [b for f, b in bounds.items() if f != fold]
        estimate = F.lit(None).cast("double")
        if others:
            own = regression.fit(priced.where(F.col("fold") != fold)).transform(own)
            # A carat far outside the known ones can't lead beyond ten times the known prices.
            low, high = min(b.low for b in others) - 2.3, max(b.high for b in others) + 2.3
            estimate = F.exp(F.greatest(F.least("log_estimate", F.lit(high)), F.lit(low)))
        parts.append(own.select("stone_id", "price", estimate.alias("estimated_price")))
    return reduce(DataFrame.unionByName, parts)


def stone_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price estimates for the stored stone inventory."""
    return price_estimates(read_input(spark, tables_dir, "diamond_stock"))
