"""Data-quality reports over the raw extracts and the document export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.functions.parse import STANDARD_GENRES, null_if_missing
from reelrules.operators import integrity
from reelrules.operators.validation import validate_person_documents as _validate_persons
from reelrules.operators.validation import validate_title_documents as _validate_titles
from reelrules.plans.common import loaded_tables, raw_catalog, table

RAW_TABLES = ["name_basics", "title_basics", "title_ratings", "title_principals", "title_crew",
              "rating_updates", "title_docs", "person_docs"]


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys carried by more than one row, per table."""
    raw = raw_catalog(spark, source_dir)
    return integrity.primary_key_violations({
        "name_basics": raw.name_basics, "title_basics": raw.title_basics,
        "title_ratings": raw.title_ratings, "title_crew": raw.title_crew})


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required title and rating fields that are missing."""
    raw = raw_catalog(spark, source_dir)
    return integrity.not_null_violations(raw.title_basics, raw.title_ratings)


def rating_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings outside 0 to 10 and negative vote counts."""
    return integrity.rating_range_violations(raw_catalog(spark, source_dir).title_ratings)


def type_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that do not fit their column's type or length."""
    raw = raw_catalog(spark, source_dir)
    return integrity.type_length_violations(raw.name_basics, raw.title_basics, raw.title_ratings)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings, genre links and credits whose parent row does not exist.

    The load keeps the rows that it rejects, so the raw extracts are not read again.
    """
    cat = loaded_tables(spark, source_dir)
    return integrity.foreign_key_violations(cat.rows("titles"), cat.rows("ratings"), cat.rows("credits"))


def duplicate_credit_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit pairs the raw sources give more than once for one credit table."""
    raw = raw_catalog(spark, source_dir)
    return integrity.duplicate_credit_pairs(raw.title_crew, raw.title_principals)


def raw_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every raw table, nothing filtered; an empty table has the count 0."""
    frames = [table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
              for t in RAW_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def title_flag_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the adult flag after the row repair, with row counts (repeats included)."""
    titles = integrity.repaired_titles(raw_catalog(spark, source_dir).title_basics)
    return titles.groupBy(F.col("isAdult").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def genre_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre names used by the raw titles, with title counts and a standard-list flag."""
    titles = integrity.repaired_titles(raw_catalog(spark, source_dir).title_basics)
    genres = null_if_missing(F.col("genres"))
    pieces = (titles.where(genres.isNotNull())
              .select("tconst", F.explode(F.split(genres, ",", -1)).alias("genreName"))
              .distinct())
    return (pieces.groupBy("genreName").agg(F.count(F.lit(1)).alias("titles"))
            .withColumn("standard", F.col("genreName").isin(*STANDARD_GENRES)))


def namesake_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names carried by two or more distinct people."""
    people = raw_catalog(spark, source_dir).name_basics
    name = null_if_missing(F.col("primaryName"))
    pairs = people.select(name.alias("primaryName"), "nconst").where("primaryName IS NOT NULL").distinct()
    return (pairs.groupBy("primaryName").agg(F.count(F.lit(1)).alias("people"))
            .where(F.col("people") > 1))


def validate_title_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken rules of the titles collection, per document."""
    return _validate_titles(table(spark, source_dir, "title_docs"))


def validate_person_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken rules of the persons collection, per document."""
    return _validate_persons(table(spark, source_dir, "person_docs"))
