"""From nested documents back to typed tables, with the catalogue's keys and constraints.

The result is laid out like a loaded catalogue without ratings: kept rows in their tables, and beside them all rows
with the reasons for which some are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelrules.functions.parse import too_long
from reelrules.operators.catalog import PARTS, Catalog, purge_part, run_concurrently, verify
from reelrules.operators.cleaning import (
    BAD_TYPE, MISSING_REQUIRED, REPEATED_KEY, TOO_LONG, failed, genre_table, is_standard_genre, mark_parents, with_key_variants,
)
from reelrules.operators.nesting import PEOPLE_FIELDS
from reelrules.session import WIDE_ROWS, spread

DOCUMENT_PARTS = ["people", "titles", "credits"]
DOCUMENT_TABLES = [t for part in DOCUMENT_PARTS for t in PARTS[part]]


def table_key(value: Column) -> Column:
    """A document id as a 32-bit key; null beyond that."""
    return F.when(value.between(-(2**31), 2**31 - 1), value.cast("int"))


def keyed_rows(docs: DataFrame, key: str, required: list[str], lengths: dict[str, int]) -> DataFrame:
    """Distinct documents with their table key and the reasons for which they are rejected."""
    missing = F.lit(False)
    for column in required:
        missing |= F.col(column).isNull()
    long = F.lit(False)
    for column, most in lengths.items():
        long |= F.coalesce(too_long(F.col(column), most), F.lit(False))
    rows = spread(docs, docs.count(), "_id", each=WIDE_ROWS).distinct().withColumn(key, table_key(F.col("_id")))
    rows = rows.withColumn("reasons", failed((F.col(key).isNull(), BAD_TYPE), (missing, MISSING_REQUIRED), (long, TOO_LONG)))
    rows = with_key_variants(rows, "_id")
    return rows.withColumn("reasons", F.when(F.col("variants") > 1, F.array_append("reasons", F.lit(REPEATED_KEY))).otherwise(F.col("reasons"))) \
        .drop("variants")


def tables_from_documents(titles: DataFrame, persons: DataFrame, out: str) -> Catalog:
    """Write and verify the eight tables under ``out``. Elements of a null array, and null elements, give no row."""
    spark = titles.sparkSession
    catalog = Catalog(spark, lambda part: f"{out}/{part}")
    people = keyed_rows(persons.select("_id", "primaryName", "birthYear", "deathYear"), "nconst", [], {"primaryName": 255})
    rows = keyed_rows(titles, "tconst", ["titleType", "primaryTitle", "isAdult"], {"titleType": 50, "primaryTitle": 500, "originalTitle": 500})
    run_concurrently({"people": lambda: people.write.parquet(f"{out}/people/rows"), "titles": lambda: rows.write.parquet(f"{out}/titles/rows")})
    people, rows = catalog.rows("people"), catalog.rows("titles")
    kept = F.size("reasons") == 0
    people.where(kept).select("nconst", "primaryName", "birthYear", "deathYear").write.parquet(f"{out}/people/person")
    rows.where(kept).select("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes") \
        .write.parquet(f"{out}/titles/title")
    genre_table(spark).write.parquet(f"{out}/titles/genre")

    links = titles.select("_id", F.explode("genres").alias("genreName")).where("genreName is not null").distinct()
    known = catalog["title"].select("tconst", F.lit(True).alias("known"))
    links = links.withColumn("tconst", table_key(F.col("_id"))).join(known, "tconst", "left")
    links.select("_id", "tconst", "genreName", (F.col("known").isNotNull() & is_standard_genre(F.col("genreName"))).alias("kept")) \
        .write.parquet(f"{out}/titles/links")
    spark.read.parquet(f"{out}/titles/links").where("kept").select("tconst", "genreName").write.parquet(f"{out}/titles/has_genre")

    lists = F.array(*[F.struct(F.lit(table).alias("credit_table"), F.col(field).alias("people")) for table, field in PEOPLE_FIELDS.items()])
    pairs = titles.select("_id", F.explode(lists).alias("l")).select("_id", "l.credit_table", F.explode("l.people").alias("person"))
    pairs = pairs.where("person is not null").distinct()
    tconst, nconst = table_key(F.col("_id")), table_key(F.col("person"))
    bad = tconst.isNull() | nconst.isNull()
    pairs = pairs.select("credit_table", tconst.alias("tconst"), nconst.alias("nconst"), F.when(bad, F.col("_id").cast("string")).alias("raw_tconst"),
                         F.when(bad, F.col("person").cast("string")).alias("raw_nconst"))
    pairs = mark_parents(pairs, catalog["title"], catalog["person"], len(PEOPLE_FIELDS) * titles.count())
    pairs.write.partitionBy("kept", "credit_table").parquet(f"{out}/credits/rows")
    verify(DOCUMENT_TABLES, {t: catalog[t] for t in DOCUMENT_TABLES})
    return catalog


def purged_documents(catalog: Catalog, out: str) -> Catalog:
    """The tables without adult titles and their rows, written to ``out``."""
    run_concurrently({p: lambda p=p: purge_part(p, catalog, f"{out}/{p}") for p in DOCUMENT_PARTS[1:]})
    return Catalog(catalog.spark, lambda part: catalog.folder(part) if part == "people" else f"{out}/{part}")


def rejected_rows(catalog: Catalog) -> DataFrame:
    """``table_name`` of every rejected row."""
    rejected = F.size("reasons") > 0
    links = catalog.spark.read.parquet(f"{catalog.folder('titles')}/links")
    return (catalog.rows("people").where(rejected).select(F.lit("person").alias("table_name"))
            .union(catalog.rows("titles").where(rejected).select(F.lit("title")))
            .union(links.where("not kept").select(F.lit("has_genre")))
            .union(catalog.rows("credits").where("kept = 'false'").select("credit_table")))
