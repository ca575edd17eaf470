"""Tables -> documents, and documents -> name baskets.

Title documents are built aggregate-then-join: the five child tables are unioned into one
long ``(tconst, kind, value)`` table and grouped once by title, so a title's children never
multiply against each other, and the title table is joined to the result once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrules.session import spread

# Child table -> document field. Genres are embedded by name, people by 64-bit id.
PEOPLE_FIELDS = {"acts_in": "actors", "directs": "directors", "produces": "producers",
                 "writes": "writers"}
TITLE_DOC_COLUMNS = ["_id", "primaryTitle", "originalTitle", "titleType", "isAdult", "startYear",
                     "endYear", "runtimeMinutes", "genres", "actors", "directors", "producers",
                     "writers"]


def person_documents(person: DataFrame, null_name: str | None = None) -> DataFrame:
    """One document per person; ``null_name`` (for example ``'None'``) replaces a null name."""
    name = F.col("primaryName")
    if null_name is not None:
        name = F.coalesce(name, F.lit(null_name))
    return person.select(F.col("nconst").cast("long").alias("_id"), name.alias("primaryName"),
                         "birthYear", "deathYear")


def rating_documents(rating: DataFrame) -> DataFrame:
    """One document per rating, keyed by the title id; the rating becomes the nearest double."""
    return rating.select(F.col("tconst").cast("long").alias("_id"),
                         F.col("averageRating").cast("double").alias("averageRating"), "numVotes")


def title_documents(title: DataFrame, has_genre: DataFrame, credits: dict[str, DataFrame]) -> DataFrame:
    """One document per title with sorted, null-free arrays of genres and credited people.

    ``credits`` maps each credit table name (``acts_in``, ``directs``, ``produces``,
    ``writes``) to its ``(tconst, nconst)`` table. Titles without children get empty arrays.
    """
    long = has_genre.select("tconst", F.lit("genres").alias("kind"),
                            F.col("genreName").alias("name"), F.lit(None).cast("long").alias("person"))
    for table, field in PEOPLE_FIELDS.items():
        long = long.unionByName(credits[table].select(
            "tconst", F.lit(field).alias("kind"), F.lit(None).cast("string").alias("name"),
            F.col("nconst").cast("long").alias("person")))
    # Sets hardly shrink where a title's rows are scattered, so they are made once its rows are together.
    children = spread(long, long.count(), "tconst").groupBy("tconst").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "genres", F.col("name")))).alias("genres"),
        *[F.array_sort(F.collect_set(F.when(F.col("kind") == f, F.col("person")))).alias(f)
          for f in PEOPLE_FIELDS.values()])
    empty_names = F.array().cast("array<string>")
    empty_ids = F.array().cast("array<bigint>")
    docs = title.join(children, "tconst", "left")
    return docs.select(
        F.col("tconst").cast("long").alias("_id"), "primaryTitle", "originalTitle", "titleType",
        "isAdult", "startYear", "endYear", "runtimeMinutes",
        F.coalesce("genres", empty_names).alias("genres"),
        *[F.coalesce(f, empty_ids).alias(f) for f in ("actors", "directors", "producers", "writers")],
    )


def resolve_names(docs: DataFrame, field: str, persons: DataFrame, null_name: str | None = None,
                  drop_empty: bool = False) -> DataFrame:
    """Replace the id array ``field`` with the sorted distinct names of those people.

    Only documents whose array is non-empty are returned. Unknown ids, null ids and null
    names contribute nothing (unless ``null_name`` stands in for null names); with
    ``drop_empty`` empty names are dropped too. ``names`` may be empty.
    """
    holders = docs.where(F.size(field) > 0).select("_id", field)
    ids = holders.select(F.col("_id").alias("doc"),
                         F.explode(F.array_distinct(field)).alias("person")).where("person IS NOT NULL")
    name = F.col("primaryName")
    if null_name is not None:
        name = F.coalesce(name, F.lit(null_name))
    people = persons.select(F.col("_id").alias("person"), name.alias("name")).where("name IS NOT NULL")
    if drop_empty:
        people = people.where(F.col("name") != "")
    names = (ids.join(people, "person")
             .groupBy("doc").agg(F.array_sort(F.collect_set("name")).alias("names")))
    return (holders.select("_id").join(names, holders["_id"] == names["doc"], "left")
            .select("_id", F.coalesce("names", F.array().cast("array<string>")).alias("names")))


def document_json(docs: DataFrame, columns: list[str] = TITLE_DOC_COLUMNS) -> DataFrame:
    """``(_id, json)``: each document as one JSON object, null fields written as JSON null."""
    return docs.select("_id", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("json"))
