"""How many shared titles lie between people, found level by level from one of them."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def degrees_from(credits: DataFrame, start: int, folder: str) -> DataFrame:
    """The shortest chain of shared titles from ``start`` to everyone it reaches: ``nconst``, ``degree``, ``via``.

    ``credits`` has one row per title and person (``tconst``, ``nconst``). ``via`` is the lowest id among the
    people one step nearer. People out of reach give no row, nor does a ``start`` without credits.

    A level first finds the lowest-numbered person of the last level on each title, then the lowest of these for
    each newly met person, so a title with very many credits never lists its pairs. Each level is written below
    ``folder``: a lost executor costs no earlier one.
    """
    spark = credits.sparkSession
    people = credits.select("tconst", "nconst")
    first = people.where(F.col("nconst") == start).select("nconst", F.lit(None).cast(people.schema["nconst"].dataType).alias("via"))
    first.limit(1).write.parquet(f"{folder}/degree=0")
    schema = "nconst {0}, via {0}".format(people.schema["nconst"].dataType.simpleString())
    for degree in itertools.count(1):
        last = spark.read.schema(schema).parquet(f"{folder}/degree={degree - 1}")
        if last.isEmpty():
            break
        titles = people.join(last.select("nconst"), "nconst").groupBy("tconst").agg(F.min("nconst").alias("via"))
        met = people.join(titles, "tconst").groupBy("nconst").agg(F.min("via").alias("via"))
        # Whoever shares a title with the last level is in it, in the one before, or new.
        before = spark.read.schema(schema).parquet(*[f"{folder}/degree={d}" for d in range(max(0, degree - 2), degree)])
        met.join(before.select("nconst"), "nconst", "left_anti").write.parquet(f"{folder}/degree={degree}")
    found = spark.read.schema(f"{schema}, degree int").option("basePath", folder).parquet(folder)
    return found.select("nconst", "degree", "via")
