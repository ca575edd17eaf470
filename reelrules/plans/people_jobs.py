"""Jobs about the people of the published catalogue: their careers and whom they work with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrules.operators.catalog import CREDIT_TABLES, Catalog
from reelrules.operators.separation import degrees_from
from reelrules.operators.vocabulary import number_items, sparse_flags
from reelrules.plans.common import purged_tables
from reelrules.session import new_run_dir, spread

ROLE_COLUMNS = {"acts_in": "acted", "directs": "directed", "writes": "wrote", "produces": "produced"}


def people_on_titles(cat: Catalog) -> DataFrame:
    """One row per person and title, with a 0/1 column for each kind of credit."""
    credits = reduce(lambda a, b: a.unionByName(b),
                     [cat[t].select("tconst", "nconst", F.lit(t).alias("credit_table")) for t in CREDIT_TABLES])
    return credits.groupBy("nconst", "tconst").agg(
        *[F.max((F.col("credit_table") == t).cast("int")).alias(c) for t, c in ROLE_COLUMNS.items()])


def person_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each credited person's titles per role, first and last year, and mean rating.

    Titles are looked up per (person, title) row, and the sums per person are combined before
    their shuffle, so a person credited on very many titles does not gather in one task.
    """
    cat = purged_tables(spark, source_dir)
    titles = cat["title"].select("tconst", "startYear").join(
        cat["rating"].select("tconst", "averageRating"), "tconst", "left")
    careers = people_on_titles(cat).join(titles, "tconst").groupBy("nconst").agg(
        *[F.sum(c).alias(c) for c in ROLE_COLUMNS.values()],
        F.count(F.lit(1)).alias("titles"),
        F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"),
        # The decimal sum is exact, so the mean does not depend on the order of the rows.
        (F.sum("averageRating").cast("double") / F.nullif(F.count("averageRating"), F.lit(0))).alias("mean_rating"))
    people = cat["person"].select("nconst", "primaryName")
    return careers.join(people, "nconst").select(
        "nconst", "primaryName", *ROLE_COLUMNS.values(), "titles", "first_year", "last_year", "mean_rating")


def closest_collaborators(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` people each person shares the most titles with, whatever their credits.

    Every person is sent the people of each of their titles, as one list a title, and counts them there. The work
    grows with the square of a title's credits, not of a person's: a person on many titles only has many rows to count.
    """
    path = f"{new_run_dir(spark, 'people-on-titles')}/data"
    cat = purged_tables(spark, source_dir)
    credits = reduce(lambda a, b: a.unionByName(b), [cat[t].select("tconst", "nconst") for t in CREDIT_TABLES])
    spread(credits, credits.count(), "tconst").groupBy("tconst").agg(F.collect_set("nconst").alias("people")) \
        .select("people").write.parquet(path)
    titles = spark.read.parquet(path).where(F.size("people") > 1)
    pairs = titles.agg(F.sum(F.size("people").cast("long") * F.size("people"))).first()[0] or 0
    shared = spread(titles.select(F.explode("people").alias("nconst"), "people"), pairs, "nconst")
    shared = (shared.select("nconst", F.explode("people").alias("collaborator")).where("nconst != collaborator")
              .groupBy("nconst", "collaborator").agg(F.count(F.lit(1)).alias("shared_titles")))
    best = Window.partitionBy("nconst").orderBy(F.desc("shared_titles"), "collaborator")
    return (shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("nconst", "rank", "collaborator", "shared_titles"))


def degrees_of_separation(spark: SparkSession, source_dir: str, start: int | None = None) -> DataFrame:
    """How many shared titles separate every credited person from ``start``, and through whom.

    ``start`` is a person's id; by default the person with the most titles, the lowest id among equals.
    """
    folder = new_run_dir(spark, "separation")
    people_on_titles(purged_tables(spark, source_dir)).select("tconst", "nconst").write.parquet(f"{folder}/credits")
    credits = spark.read.parquet(f"{folder}/credits")
    if start is None:
        busiest = credits.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").first()
        start = busiest["nconst"] if busiest else -1  # nobody is credited, so nobody is reached
    return degrees_from(credits, start, f"{folder}/levels")


def title_people_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The names credited on each title, by kind of credit, as positions in one vocabulary of all such names.

    The vocabulary (``credit_table``, ``primaryName``, ``position``) is published beside the result's run.
    """
    cat = purged_tables(spark, source_dir)
    credits = reduce(lambda a, b: a.unionByName(b),
                     [cat[t].select("tconst", "nconst", F.lit(t).alias("credit_table")) for t in CREDIT_TABLES])
    names = cat["person"].where("primaryName is not null").select("nconst", "primaryName")
    items = credits.join(names, "nconst").select("tconst", "credit_table", "primaryName")
    vocabulary = number_items(items.select("credit_table", "primaryName"), new_run_dir(spark, "credited-names"))
    return sparse_flags(items, "tconst", vocabulary)
