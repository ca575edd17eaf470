"""The five raw catalogue extracts, plus the rating feed and the document-store export.

Raw extracts are read with every column as text; parsing happens later, column by
column, so that a bad cell rejects one row instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = {
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_crew": ["tconst", "directors", "writers"],
}

TITLE_COLUMNS = RAW_COLUMNS["title_basics"]


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.<fmt>``."""
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.format(fmt).load(path)


def stored_as(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a table: the first of ``<name>.parquet``, ``<name>.tsv`` and ``<name>.json`` that exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    for fmt in ("parquet", "tsv", "json"):
        path = hadoop.Path(f"{source_dir.rstrip('/')}/{name}.{fmt}")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return path.toString(), fmt
    raise FileNotFoundError(f"{source_dir} holds no {name}.parquet, {name}.tsv or {name}.json")


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw extract with every column cast to text, in the documented column order."""
    path, fmt = stored_as(spark, source_dir, name)
    if fmt == "tsv":
        from reelrules.sources.tsv import read_delimited
        df = read_delimited(spark, path, first_column=RAW_COLUMNS[name][0])
        if name in ("title_principals", "title_crew"):  # other lines are rejected with their key, by the load
            df = df.where(F.col(RAW_COLUMNS[name][-1]).isNotNull())
    else:
        df = spark.read.parquet(path)
        if name == "name_basics" and "knownForTitles" in df.columns:  # only in text does a missing last field mean a short line
            df = df.withColumn("knownForTitles", F.coalesce("knownForTitles", F.lit("\\N")))
    cols = [c for c in RAW_COLUMNS[name] if c in df.columns]
    return df.select([F.col(c).cast("string").alias(c) for c in cols])


class RawCatalog:
    """The five raw extracts that feed the relational catalogue, each read when it is first used."""

    def __init__(self, **tables: DataFrame):
        self._tables = tables

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawCatalog":
        raw = cls()
        raw._read = lambda name: read_raw_table(spark, source_dir, name)
        return raw

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_COLUMNS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]
