"""Streaming jobs run over the source folder until everything available has arrived.

Each stream has a lasting folder for its checkpoint and tables, so calling a job again continues it:
only files that came since are read. A feed is one file, or a folder to which files are only added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.plans.common import loaded_tables, raw_catalog, state_dir, table
from reelrules.plans.mining_jobs import GENRE_SUPPORT, PEOPLE_SUPPORT, document_genre_baskets, document_name_baskets
from reelrules.streaming import credits, daily_counts, itemsets, ratings, titles


def _home(spark: SparkSession, source_dir: str, feed: str, static: list[str], name: str) -> str:
    """Where a stream lives. Other static tables, or another file in place of the feed, begin a new one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{feed}.parquet")
    single = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile()
    return state_dir(spark, source_dir, name, static + [feed] * single)


def stream_rating_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The update feed applied as a stream to the rating table, restartable from its checkpoint."""
    cat = loaded_tables(spark, source_dir)
    base = cat["rating"].withColumn("updated_at", F.lit(None).cast("timestamp"))
    out = _home(spark, source_dir, "rating_updates", ["title_ratings", "title_basics"], "rating-stream")
    ratings.start_rating_stream(spark, source_dir, base, cat["title"], out)
    return ratings.compact_ratings(spark, base, out)


def stream_credit_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal credits ingested as a stream into the four credit tables, deduplicated and key-checked."""
    cat = loaded_tables(spark, source_dir)
    out = _home(spark, source_dir, "title_principals", ["title_crew", "title_basics", "name_basics"], "credit-stream")
    credits.start_credit_stream(spark, source_dir, raw_catalog(spark, source_dir).title_crew,
                                cat["title"], cat["person"], out)
    return credits.current_credits(spark, out)


def stream_title_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw titles ingested as a stream into a current title table and a quarantine."""
    out = _home(spark, source_dir, "title_basics", [], "title-stream")
    titles.start_title_stream(spark, source_dir, out)
    titles.current_quarantine(spark, out).write.mode("overwrite").parquet(f"{out}/quarantine")
    return titles.current_titles(spark, out)


def stream_daily_rating_update_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily update counts maintained by a stream over the feed."""
    out = _home(spark, source_dir, "rating_updates", [], "daily-count-stream")
    daily_counts.start_daily_count_stream(spark, source_dir, out)
    return daily_counts.current_daily_counts(spark, out)


def itemset_kinds(persons: DataFrame) -> dict[str, itemsets.Kind]:
    """Genres, co-directors and co-producers of title documents, with the thresholds of the mining jobs.

    A name is kept if at least a thousandth of the baskets hold it, so that small collections give sets too.
    """
    return {
        "genres": itemsets.Kind(document_genre_baskets, GENRE_SUPPORT),
        "directors": itemsets.Kind(lambda docs: document_name_baskets(docs, persons, "directors", min_names=2),
                                   PEOPLE_SUPPORT, name_share=0.001),
        "producers": itemsets.Kind(lambda docs: document_name_baskets(docs, persons, "producers", drop_empty=True),
                                   PEOPLE_SUPPORT, name_share=0.001),
    }


def stream_document_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent genre, co-director and co-producer sets, kept current while title documents arrive."""
    out = _home(spark, source_dir, "title_docs", ["person_docs"], "itemset-stream")
    itemsets.start_itemset_stream(spark, source_dir, itemset_kinds(table(spark, source_dir, "person_docs")), out)
    return itemsets.current_itemsets(spark, out)
