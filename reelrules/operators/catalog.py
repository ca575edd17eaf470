"""Loading the nine catalogue tables in four parts, and purging adult titles with cascade.

People and titles come first; ratings and credits are checked against them. Each part is written as
Parquet, which cuts the lineage for the next one, and verified (keys, required fields, ranges, lengths,
foreign keys) before anyone reads it. Rejected rows stay beside the tables, with their reasons.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators.cleaning import (
    CREDIT_SOURCES, PERSON_COLUMNS, RATING_COLUMNS, TITLE_TABLE_COLUMNS, build_has_genre, checked_credits,
    genre_table, person_rows, rating_rows, title_rows,
)
from reelrules.operators.integrity import table_violations
from reelrules.sources.raw import RawCatalog
from reelrules.sources.tables import store_table

T = TypeVar("T")

# Parents before children.
TABLES = ["person", "title", "genre", "rating", "has_genre", "directs", "writes", "produces",
          "acts_in"]
CREDIT_TABLES = list(CREDIT_SOURCES)

# Tables of each part, and the raw extracts that it depends on.
PARTS = {"people": ["person"], "titles": ["title", "genre", "has_genre"], "ratings": ["rating"],
         "credits": CREDIT_TABLES}
PART_INPUTS = {"people": ["name_basics"], "titles": ["title_basics"], "ratings": ["title_ratings", "title_basics"],
               "credits": ["title_crew", "title_principals", "title_basics", "name_basics"]}
PART_OF = {table: part for part, tables in PARTS.items() for table in tables}

CREDIT_SCHEMA = "tconst int, nconst int"
CREDIT_ROWS = f"{CREDIT_SCHEMA}, raw_tconst string, raw_nconst string, missing array<string>, kept string, credit_table string"


class ConstraintError(RuntimeError):
    """A built table breaks a key or constraint; the catalogue is not published."""


class Catalog:
    """The nine typed tables. ``folder`` gives the folder of a part and may build it first."""

    def __init__(self, spark: SparkSession, folder: Callable[[str], str]):
        self.spark, self.folder = spark, folder

    def __getitem__(self, table: str) -> DataFrame:
        return read_part(self.spark, self.folder(PART_OF[table]), table)

    def rows(self, part: str) -> DataFrame:
        """All distinct raw rows of a part, parsed, with the reasons for which rows are rejected."""
        reader = self.spark.read.schema(CREDIT_ROWS) if part == "credits" else self.spark.read
        return reader.parquet(f"{self.folder(part)}/rows")

    def counts(self) -> dict[str, int]:
        return run_concurrently({t: lambda t=t: self[t].count() for t in TABLES})


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run independent Spark jobs from a few driver threads, so small jobs share the executors."""
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def read_part(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a part's folder. A credit table without rows has no folder and reads as empty."""
    if table not in CREDIT_TABLES:
        return spark.read.parquet(f"{folder}/{table}")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/rows/kept=true/credit_table={table}")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(CREDIT_SCHEMA).parquet(path.toString())
    return spark.createDataFrame([], CREDIT_SCHEMA)


def build_part(part: str, raw: RawCatalog, parents: Catalog, out: str) -> None:
    """Write the tables of one part to ``out`` and verify them; ``parents`` holds the parts before it."""
    spark = parents.spark
    if part == "credits":
        # Kept and rejected pairs come from one pass over both sources.
        store_table(checked_credits(raw.title_crew, raw.title_principals, parents["title"], parents["person"]),
                    f"{out}/rows", "kept", "credit_table")
    else:
        parsed = {"people": lambda: person_rows(raw.name_basics), "titles": lambda: title_rows(raw.title_basics),
                  "ratings": lambda: rating_rows(raw.title_ratings, parents["title"])}[part]()
        store_table(parsed, f"{out}/rows")
        kept = spark.read.parquet(f"{out}/rows").where(F.size("reasons") == 0)
        tables = {"people": lambda: {"person": kept.select(PERSON_COLUMNS)},
                  "titles": lambda: {"title": kept.select(TITLE_TABLE_COLUMNS), "genre": genre_table(spark),
                                     "has_genre": build_has_genre(kept)},
                  "ratings": lambda: {"rating": kept.select(RATING_COLUMNS)}}[part]()
        run_concurrently({t: lambda t=t, df=df: store_table(df, f"{out}/{t}") for t, df in tables.items()})
    built = {t: read_part(spark, out, t) for t in PARTS[part]}
    if part in ("ratings", "credits"):
        built |= {"title": parents["title"]}
    if part == "credits":
        built |= {"person": parents["person"]}
    verify(PARTS[part], built)


def verify(names: list[str], tables: dict[str, DataFrame]) -> None:
    """Raise :class:`ConstraintError` if a table breaks a key or constraint (one job)."""
    checks = [table_violations(t, tables[t], tables) for t in names]
    # One row for each table and broken rule.
    broken = (reduce(lambda a, b: a.unionByName(b), checks).groupBy("table_name", "rule")
              .agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("first_key")).collect())
    if broken:
        raise ConstraintError(str([tuple(r) for r in broken]))


def adult_titles(titles: DataFrame, path: str) -> DataFrame:
    """Ids of the adult titles, stored under ``path``.

    The size of stored ids is known before a join is planned: while they are few, their child rows are not shuffled.
    """
    titles.where("isAdult").select("tconst").write.parquet(path)
    return titles.sparkSession.read.parquet(path)


def purge_part(part: str, loaded: Catalog, out: str) -> None:
    """Write one part without adult titles and, following the foreign keys, without their child rows."""
    adult = adult_titles(loaded["title"], f"{out}/adult")
    if part == "credits":
        credits = reduce(lambda a, b: a.unionByName(b),
                         [loaded[t].withColumn("credit_table", F.lit(t)) for t in CREDIT_TABLES])
        store_table(credits.join(adult, "tconst", "left_anti"), f"{out}/rows/kept=true", "credit_table")
        return
    for table in PARTS[part]:
        rows = loaded[table]
        if table == "title":
            rows = rows.where("not isAdult")
        elif table != "genre":
            rows = rows.join(adult, "tconst", "left_anti")
        store_table(rows, f"{out}/{table}")


def build_tables(spark: SparkSession, raw: RawCatalog, out: str) -> Catalog:
    """Build, verify and write the nine tables under ``out`` (before any purge), parents first."""
    catalog = Catalog(spark, lambda part: f"{out}/{part}")
    for parts in (["people", "titles"], ["ratings", "credits"]):
        run_concurrently({p: lambda p=p: build_part(p, raw, catalog, f"{out}/{p}") for p in parts})
    return catalog


def purge_adult_titles(catalog: Catalog, out: str) -> Catalog:
    """The catalogue without adult titles and their child rows, written to ``out``; people are untouched."""
    parts = [p for p in PARTS if p != "people"]
    run_concurrently({p: lambda p=p: purge_part(p, catalog, f"{out}/{p}") for p in parts})
    return Catalog(catalog.spark, lambda part: f"{out}/{part}" if part in parts else catalog.folder(part))
