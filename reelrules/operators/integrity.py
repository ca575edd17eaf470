"""Keys and constraints as data-quality jobs.

A database refuses a bad write; here each rule is a query that returns the violating rows,
so a load can fail, or quarantine, with a full report instead of stopping at the first
bad row. Raw-side checks report raw text; table-side checks run on typed tables before
they are published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrules.functions.parse import (
    is_decimal_text, null_if_missing, parse_int, parse_rating, rating_fits,
)
from reelrules.operators.cleaning import (
    CREDIT_SOURCES, ORPHAN, REPEATED_KEY, failed, genre_pieces, is_standard_genre, kept_titles, labelled_credit_pairs,
    orphan_credits, repaired_titles,
)
from reelrules.session import spread


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------------------------
# Raw-side checks

RAW_KEYS = {"name_basics": "nconst", "title_basics": "tconst", "title_ratings": "tconst",
            "title_crew": "tconst"}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw key texts carried by two or more rows (exact repeats included), per table."""
    frames = []
    for name, key in RAW_KEYS.items():
        frames.append(
            tables[name].where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key", "rows"))
    return _union_all(frames)


def _explode_broken(df: DataFrame, table: str, key: str, checks: dict[str, Column], *more: str) -> DataFrame:
    """One row for each column of a row whose check is true, all in one pass over the table."""
    found = F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                      for c, broken in checks.items()])
    rows = df.select(F.lit(table).alias("table_name"), F.col(key).alias("key"),
                     F.explode(F.filter(found, lambda x: x.isNotNull())).alias("v"))
    return rows.select("table_name", "key", "v.column_name", *more)


def not_null_violations(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Required fields that are missing after the title repair (``\\N`` read as null)."""
    def missing(*columns: str) -> dict[str, Column]:
        return {c: null_if_missing(F.col(c)).isNull() for c in columns}

    return _explode_broken(repaired_titles(title_basics), "title_basics", "tconst",
                           missing("titleType", "primaryTitle", "isAdult")).unionByName(
        _explode_broken(title_ratings, "title_ratings", "tconst", missing("averageRating", "numVotes"))).distinct()


def rating_range_violations(title_ratings: DataFrame) -> DataFrame:
    """Ratings that round outside [0, 10] and negative vote counts, as raw text."""
    rating = parse_rating(F.col("averageRating"))
    rows = _explode_broken(title_ratings, "title_ratings", "tconst", {
        "averageRating": (rating < 0) | (rating > 10), "numVotes": parse_int(F.col("numVotes")) < 0}, "v.value")
    rule = F.when(F.col("column_name") == "numVotes", "votes_nonnegative").otherwise("rating_range")
    return rows.select(F.col("key").alias("tconst"), rule.alias("rule"), "value").distinct()


def _misfits(df: DataFrame, table: str, key: str, checks: dict[str, Column]) -> DataFrame:
    """Non-null values that break their column's check; a check that can't be made is broken."""
    return _explode_broken(df, table, key, {
        c: null_if_missing(F.col(c)).isNotNull() & F.coalesce(broken, F.lit(True)) for c, broken in checks.items()}, "v.value")


def type_length_violations(name_basics: DataFrame, title_basics: DataFrame,
                           title_ratings: DataFrame) -> DataFrame:
    """Raw values that do not fit their column's type or maximum length."""

    def not_id(c: str, prefix: str) -> Column:
        return ~F.col(c).rlike(rf"\A{prefix}[0-9]+\z")

    def not_int(c: str) -> Column:
        return parse_int(F.col(c)).isNull()

    def longer(c: str, n: int) -> Column:
        return F.char_length(F.col(c)) > F.lit(n)

    titles = repaired_titles(title_basics)
    rating = parse_rating(F.col("averageRating"))
    frames = [
        _misfits(name_basics, "name_basics", "nconst", {
            "nconst": not_id("nconst", "nm"),
            "birthYear": not_int("birthYear"),
            "deathYear": not_int("deathYear"),
            "primaryName": longer("primaryName", 255),
        }),
        _misfits(titles, "title_basics", "tconst", {
            "tconst": not_id("tconst", "tt"),
            "isAdult": ~F.col("isAdult").isin("0", "1"),
            "startYear": not_int("startYear"),
            "endYear": not_int("endYear"),
            "runtimeMinutes": not_int("runtimeMinutes"),
            "titleType": longer("titleType", 50),
            "primaryTitle": longer("primaryTitle", 500),
            "originalTitle": longer("originalTitle", 500),
        }),
        _misfits(title_ratings, "title_ratings", "tconst", {
            "tconst": not_id("tconst", "tt"),
            "numVotes": not_int("numVotes"),
            "averageRating": ~(is_decimal_text(F.col("averageRating"))
                               & F.coalesce(rating_fits(rating), F.lit(False))),
        }),
    ]
    return _union_all(frames).distinct()


def foreign_key_violations(title_rows: DataFrame, rating_rows: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """Child rows whose title, person or genre does not exist.

    Takes the parsed rows that the load keeps of titles, ratings and credits, the rejected ones included.
    """
    ratings = rating_rows.where(F.array_remove("reasons", REPEATED_KEY) == F.array(F.lit(ORPHAN))).select(
        F.lit("rating").alias("child_table"), "tconst", F.lit("title").alias("parent_table"),
        F.col("tconst").cast("string").alias("value"))
    genres = genre_pieces(kept_titles(title_rows)).where(~is_standard_genre(F.col("genreName"))).select(
        F.lit("has_genre").alias("child_table"), "tconst", F.lit("genre").alias("parent_table"),
        F.col("genreName").alias("value"))
    credits = orphan_credits(credit_rows).select(
        F.col("credit_table").alias("child_table"), "tconst", "parent_table",
        F.when(F.col("parent_table") == "title", F.col("tconst")).otherwise(F.col("nconst")).cast("string").alias("value"))
    return _union_all([ratings, genres, credits]).distinct()


def duplicate_credit_pairs(title_crew: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Raw ``(tconst, nconst)`` text pairs given two or more times for one credit table."""
    return (labelled_credit_pairs(title_crew, title_principals)
            .groupBy("credit_table", "tconst", "nconst").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# ---------------------------------------------------------------------------------------------
# Table-side checks, run before a typed table is published

# Primary keys, required columns, maximum lengths and parents of the nine catalogue tables.
TABLE_RULES = {
    "person": {"key": ["nconst"], "required": ["nconst"], "lengths": {"primaryName": 255}},
    "title": {"key": ["tconst"], "required": ["tconst", "titleType", "primaryTitle", "isAdult"],
              "lengths": {"titleType": 50, "primaryTitle": 500, "originalTitle": 500}},
    "genre": {"key": ["genreName"], "required": ["genreName"], "lengths": {"genreName": 50}},
    "rating": {"key": ["tconst"], "required": ["tconst", "averageRating", "numVotes"],
               "parents": {"tconst": "title"}},
    "has_genre": {"key": ["tconst", "genreName"], "required": ["tconst", "genreName"],
                  "parents": {"tconst": "title", "genreName": "genre"}},
}
for _credit in CREDIT_SOURCES:
    TABLE_RULES[_credit] = {"key": ["tconst", "nconst"], "required": ["tconst", "nconst"],
                            "parents": {"tconst": "title", "nconst": "person"}}

PARENT_KEYS = {"title": "tconst", "person": "nconst", "genre": "genreName"}


def table_violations(name: str, table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, key)`` for every broken rule of one typed catalogue table."""
    rules = TABLE_RULES[name]
    key_cols = rules["key"]
    key_text = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])

    def report(df: DataFrame, rule: Column) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), rule.alias("rule"), key_text.alias("key"))

    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in rules["required"]]
    checks += [(F.char_length(c) > n, f"max_length:{c}") for c, n in rules.get("lengths", {}).items()]
    if name == "rating":
        checks += [((F.col("averageRating") < 0) | (F.col("averageRating") > 10), "check:averageRating"),
                   (F.col("numVotes") < 0, "check:numVotes")]
    frames = [report(table, F.explode(failed(*checks)))]
    keys, rows, first = table.select(*key_cols), table.count(), key_cols[0]
    # The rows of a first key column come together once, for the key and for that column's parent.
    counted = spread(keys, rows, first).groupBy(*key_cols).agg(F.count(F.lit(1)).cast("int").alias("n"))
    broken = F.when(F.col("n") > 1, F.array(F.lit("primary_key"))).otherwise(F.array().cast("array<string>"))
    for column, parent in rules.get("parents", {}).items():
        parent_keys = parents[parent].select(F.col(PARENT_KEYS[parent]).alias(column))
        rule = F.lit(f"foreign_key:{column}")
        if column == first:
            counted = counted.join(parent_keys.withColumn("known", F.lit(True)), column, "left")
            orphan = F.col(column).isNotNull() & F.col("known").isNull()
            broken = F.concat(broken, F.array_repeat(rule, F.when(orphan, F.col("n")).otherwise(0)))
        else:
            children = keys.where(F.col(column).isNotNull())
            if parent != "genre":  # few genres, each on very many titles
                children = spread(children, rows, column)
            frames.append(report(children.join(parent_keys, column, "left_anti"), rule))
    return _union_all([report(counted, F.explode(broken)), *frames])
