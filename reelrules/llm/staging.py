"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelrules.session import new_run_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to the shared folder and read back: a lost executor costs no earlier step."""
    folder = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of the links (``a``, ``b``) reaches: ``id``, ``component``.

    Every round takes the smallest label among the neighbours, then follows the label's own label, so
    long chains take a logarithmic number of rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component")).withColumnRenamed("a", "id")
    both, labels = written(both, "links"), written(labels, "components")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        step = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        step = written(step, "components")
        ahead = step.select(F.col("id").alias("to"), F.col("to").alias("component"))
        step = written(step.join(ahead, "to").select("id", "old", F.least("to", "component").alias("component")), "components")
        labels = step.select("id", "component")
        if step.where("old != component").isEmpty():
            return labels
