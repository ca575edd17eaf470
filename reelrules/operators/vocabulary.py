"""Numbering a vocabulary of any size, and baskets as sparse membership flags over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def number_items(items: DataFrame, path: str) -> DataFrame:
    """Publish the distinct rows of ``items`` under ``path``, sorted and numbered from 0 without gaps (``position``).

    Rows are sorted over all tasks and written; each part then starts where those before it end.
    Only the sizes of the parts, one row each, are added up in one place.
    """
    spark = items.sparkSession
    placed = items.distinct().sort(*items.columns).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{path}/sorted")
    rows = spark.read.schema(placed.schema).parquet(f"{path}/sorted").withColumn("part", F.shiftright("place", 33))
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    starts = sizes.select("part", "first", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    numbered = rows.join(starts, "part").select(*items.columns, (F.col("before") + F.col("place") - F.col("first")).alias("position"))
    numbered.write.parquet(f"{path}/vocabulary")
    return spark.read.schema(numbered.schema).parquet(f"{path}/vocabulary")


def sparse_flags(pairs: DataFrame, basket: str, vocabulary: DataFrame) -> DataFrame:
    """``positions`` of each basket's items in the vocabulary, ascending, each once."""
    items = [c for c in vocabulary.columns if c != "position"]
    found = pairs.join(vocabulary, items).groupBy(basket).agg(F.collect_set(F.col("position").cast("int")).alias("positions"))
    return found.select(basket, F.array_sort("positions").alias("positions"))
