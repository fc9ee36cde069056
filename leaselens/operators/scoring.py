"""Odds of late payment from what is known about an order before it ships.

The model adds up one weight per attribute value.  Orders with the same attributes and outcome are counted once before it is
fitted, and what it learns is a table: a row per attribute value, which is all that scoring needs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Name under which the intercept stands among the attributes of the stored weights.
INTERCEPT = "(intercept)"
WEIGHTS = "attribute string, value string, weight double"


def learn_weights(orders: DataFrame, attributes: list[str], penalty: float = 0.005, tolerance: float = 1e-12) -> DataFrame:
    """Weights of the log-odds of ``late``, a row per value of each of the text columns ``attributes``, and the intercept.

    They minimise the mean log loss plus ``penalty`` times the sum of their squares, the intercept not included.  NULL is a value
    like any other.  Without both late and other orders there is nothing to learn and the result is empty.
    """
    spark = orders.sparkSession
    # A mark before each text tells NULL from every text.
    marked = [F.coalesce(F.concat(F.lit("="), F.col(a)), F.lit("null")).alias(a) for a in attributes]
    profiles = orders.groupBy(*marked, F.col("late").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n")).persist()
    try:
        if profiles.select("label").distinct().count() < 2:
            return spark.createDataFrame([], WEIGHTS)
        numbers, vectors = [f"{a}_number" for a in attributes], [f"{a}_vector" for a in attributes]
        index = StringIndexer(inputCols=attributes, outputCols=numbers, stringOrderType="alphabetAsc").fit(profiles)
        indexed = index.transform(profiles)
        encoded = OneHotEncoder(inputCols=numbers, outputCols=vectors, dropLast=False).fit(indexed).transform(indexed)
        rows = VectorAssembler(inputCols=vectors, outputCol="features").transform(encoded).select("features", "label", "n")
        # The library halves the squares.
        fitted = LogisticRegression(weightCol="n", regParam=2 * penalty, standardization=False, tol=tolerance, maxIter=1000).fit(rows)
    finally:
        profiles.unpersist()
    values = [(a, None if v == "null" else v[1:]) for a, labels in zip(attributes, index.labelsArray, strict=True) for v in labels]
    weights = [(*value, float(w)) for value, w in zip(values, fitted.coefficients.toArray(), strict=True)]
    return spark.createDataFrame([(INTERCEPT, None, float(fitted.intercept)), *weights], WEIGHTS)


def late_probability(orders: DataFrame, attributes: list[str], weights: DataFrame) -> DataFrame:
    """``orders`` with ``probability``, that of late payment.  Values without a weight count 0; without an intercept it is NULL."""
    odds = weights.where(F.col("attribute") == INTERCEPT).select("weight").scalar()
    scored = orders
    for a in attributes:
        own = weights.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.col("weight").alias(f"_{a}"))
        scored = scored.join(own, F.col(a).eqNullSafe(F.col("_value")), "left").drop("_value")
        odds = odds + F.coalesce(f"_{a}", F.lit(0.0))
    return scored.withColumn("probability", 1 / (1 + F.exp(-odds))).drop(*[f"_{a}" for a in attributes])
