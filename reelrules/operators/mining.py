"""Frequent itemsets and association rules.

Itemsets come from Spark MLlib's parallel FP-growth, with two corrections:

* the support threshold is an exact integer ``t = ceil(min_support * N)`` computed with
  rational arithmetic; FP-growth receives ``(t - 0.5) / N`` so its own floating point
  ceiling lands on ``t`` too;
* output items are sorted, and counts are kept as integers.

Rules are generated here rather than by MLlib, which only emits single-item consequents:
consequents grow item by item while the confidence holds, and both sides are joined back to
the itemsets for their counts. Subsets of a frequent set are frequent, so the joins lose
nothing.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrules.session import shared_dir

def exact_min_count(min_support: float, n: int) -> int:
    """``ceil(min_support * n)`` in exact arithmetic (never below 1)."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def itemset_schema(item_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("items", T.ArrayType(item_type)),
        T.StructField("freq", T.LongType()),
        T.StructField("support", T.DoubleType()),
    ])


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items",
                      n: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """All item sets of any length held by at least ``ceil(min_support * N)`` baskets.

    ``baskets`` holds one array of distinct items per basket; ``N`` is the number of
    baskets (pass it when already known). Returns ``items`` (sorted), ``freq`` and
    ``support = freq / N``.
    """
    spark = baskets.sparkSession
    item_type = baskets.schema[items].dataType.elementType
    data = baskets.select(F.col(items).alias("items"))
    if n is None:
        n = data.count()
    if n == 0:
        return spark.createDataFrame([], itemset_schema(item_type))
    threshold = exact_min_count(min_support, n)
    growth = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        growth = growth.setNumPartitions(num_partitions)
    model = growth.fit(data)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Every split of a frequent set into non-empty antecedent and consequent.

    Keeps rules with ``f(A+C) / f(A) >= min_confidence`` (exact, inclusive) and reports
    ``support = f(A+C)/N``, ``confidence = f(A+C)/f(A)`` and
    ``lift = f(A+C)*N / (f(A)*f(C))``.

    Consequents grow by one item a level. Moving an item from the antecedent to the
    consequent never raises the confidence, so only rules that reach it are extended, and
    sets of any size are split without listing their subsets.
    """
    conf = Fraction(str(min_confidence))
    counts_a = itemsets.select(F.col("items").alias("antecedents"), F.col("freq").alias("freq_a"))
    counts_c = itemsets.select(F.col("items").alias("consequents"), F.col("freq").alias("freq_c"))
    shared_dir(itemsets.sparkSession)  # where the levels are checkpointed
    level = (itemsets.where(F.size("items") >= 2)
             .select("items", "freq", F.explode("items").alias("item"))
             .select("items", "freq", F.array("item").alias("consequents")))
    levels = []
    while True:
        level = (level.withColumn("antecedents", F.array_except("items", "consequents"))
                 .join(counts_a, "antecedents")
                 .where(F.col("freq") * F.lit(conf.denominator) >= F.col("freq_a") * F.lit(conf.numerator))
                 .checkpoint())
        levels.append(level)
        if level.isEmpty():
            break
        # Items are sorted: adding only later ones makes each consequent once.
        level = (level.where(F.size("antecedents") > 1)
                 .select("items", "freq", "consequents",
                         F.explode(F.expr("filter(antecedents, x -> x > element_at(consequents, -1))")).alias("item"))
                 .select("items", "freq", F.array_append("consequents", F.col("item")).alias("consequents")))
    rules = reduce(DataFrame.unionByName, levels).join(counts_c, "consequents")
    return rules.select(
        "antecedents", "consequents",
        (F.col("freq") / F.lit(n)).alias("support"),
        (F.col("freq") / F.col("freq_a")).alias("confidence"),
        ((F.col("freq").cast("double") * F.lit(n).cast("double"))
         / (F.col("freq_a").cast("double") * F.col("freq_c").cast("double"))).alias("lift"),
    )


def top_itemsets(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent sets, ties broken by items ascending, numbered from 1."""
    top = itemsets.orderBy(F.desc("freq"), F.asc("items")).limit(k)
    order = Window.orderBy(F.desc("freq"), F.asc("items"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "items", "freq", "support")


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest rules: confidence, then lift, descending; then both sides ascending."""
    keys = [F.desc("confidence"), F.desc("lift"), F.asc("antecedents"), F.asc("consequents")]
    top = rules.orderBy(*keys).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
                      "antecedents", "consequents", "support", "confidence", "lift")
