"""Jobs that clean the raw extracts into the nine catalogue tables and report on the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators import cleaning
from reelrules.operators.catalog import TABLES
from reelrules.operators.refresh import CatalogStore
from reelrules.plans.common import loaded_tables, purged_tables, raw_catalog
from reelrules.sources.tables import literal_table

CREDIT_TABLES = ["directs", "writes", "produces", "acts_in"]


def clean_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed person table (rejected people are quarantined by the load)."""
    return loaded_tables(spark, source_dir)["person"]


def clean_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed title table, after row repair; adult titles are still present."""
    return loaded_tables(spark, source_dir)["title"]


def clean_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed rating table: valid, unambiguous ratings of kept titles."""
    return loaded_tables(spark, source_dir)["rating"]


def build_has_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The title-genre bridge table, standard genres only."""
    return loaded_tables(spark, source_dir)["has_genre"]


def build_directs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew directors merged with principal directors, both keys checked."""
    return loaded_tables(spark, source_dir)["directs"]


def build_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew writers merged with principal writers, both keys checked."""
    return loaded_tables(spark, source_dir)["writes"]


def build_produces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal producers, both keys checked."""
    return loaded_tables(spark, source_dir)["produces"]


def build_acts_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal actors and actresses, both keys checked."""
    return loaded_tables(spark, source_dir)["acts_in"]


def _count_rows(spark: SparkSession, counts: dict[str, int], column: str) -> DataFrame:
    return literal_table(spark, [(t, int(counts[t])) for t in TABLES], f"table_name string, {column} bigint")


def load_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, verify and purge the catalogue; rows per table after the purge."""
    return _count_rows(spark, purged_tables(spark, source_dir).counts(), "rows")


def refresh_catalog(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Bring the catalogue stored in the folder ``store`` up to date; the number of changed keys per table."""
    return CatalogStore(spark, store).refresh(raw_catalog(spark, source_dir))


def purge_adult_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the cascading purge of adult titles removes from each table."""
    b, a = loaded_tables(spark, source_dir).counts(), purged_tables(spark, source_dir).counts()
    return _count_rows(spark, {t: b[t] - a[t] for t in TABLES}, "rows_removed")


def title_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw title rows the load rejects, one row per reason."""
    return cleaning.rejected(loaded_tables(spark, source_dir).rows("titles"), cleaning.TITLE_COLUMNS)


def repair_shifted_title_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw title rows with a null genres field, repaired where they hold exactly one tab."""
    return cleaning.repaired_title_rows(raw_catalog(spark, source_dir).title_basics)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: distinct raw records read, rows kept by the load (before the purge), and the gap."""
    raw = raw_catalog(spark, source_dir)
    repaired = cleaning.repaired_titles(raw.title_basics).distinct()
    pieces = (repaired.where(F.col("genres").isNotNull() & (F.col("genres") != "\\N"))
              .select("tconst", F.explode(F.split("genres", ",", -1)).alias("genre")).distinct())
    frames = [
        raw.name_basics.distinct().select(F.lit("person").alias("table_name")),
        repaired.select(F.lit("title").alias("table_name")),
        raw.title_ratings.distinct().select(F.lit("rating").alias("table_name")),
        pieces.select(F.lit("has_genre").alias("table_name")),
    ]
    pairs = cleaning.labelled_credit_pairs(raw.title_crew, raw.title_principals).distinct()
    frames.append(pairs.select(F.col("credit_table").alias("table_name")))
    rows_in = frames[0]
    for f in frames[1:]:
        rows_in = rows_in.unionByName(f)
    rows_in = rows_in.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_in"))
    counts = loaded_tables(spark, source_dir).counts()
    rows_out = literal_table(spark, [(t, int(counts[t])) for t in TABLES if t != "genre"],
                             "table_name string, rows_out bigint")
    return (rows_out.join(rows_in, "table_name", "left")
            .select("table_name", F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"), "rows_out")
            .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out")))


def person_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw people rows the load rejects (bad id or year, name too long, ambiguous key), per reason."""
    return cleaning.rejected(loaded_tables(spark, source_dir).rows("people"), cleaning.PERSON_RAW_COLUMNS)


def rating_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ratings the load rejects (bad value, out of range, ambiguous key, orphan), per reason."""
    return cleaning.rejected(loaded_tables(spark, source_dir).rows("ratings"), cleaning.RATING_COLUMNS)


def orphan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits the load drops because their title or person does not exist, per credit table."""
    return cleaning.orphan_credits(loaded_tables(spark, source_dir).rows("credits"))


def unparsed_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits the load drops because the id of the title or person is malformed, as given."""
    rows = loaded_tables(spark, source_dir).rows("credits").where("kept = 'false' and (tconst is null or nconst is null)")
    return rows.select("credit_table", F.col("raw_tconst").alias("tconst"), F.col("raw_nconst").alias("nconst"))
