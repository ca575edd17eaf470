"""Jobs over the rating update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators import upsert
from reelrules.operators.nesting import resolve_names
from reelrules.plans.common import loaded_tables, purged_tables, state_dir, table
from reelrules.plans.document_jobs import person_documents, title_documents
from reelrules.session import WIDE_ROWS, new_run_dir, spread
from reelrules.sources.tables import VersionedTable


def rating_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the update feed into the rating table: the latest usable update per title wins.

    The rating table lasts between runs: version 1 is the loaded one, the next has the updates
    merged in. A rerun over the same feed changes nothing; ignored updates are written beside it.
    """
    home = state_dir(spark, source_dir, "ratings", ["title_ratings", "title_basics", "rating_updates"])
    ratings = VersionedTable(spark, f"{home}/rating")
    if (ratings.current() or 0) < 2:
        cat = loaded_tables(spark, source_dir)
        updates = table(spark, source_dir, "rating_updates")
        if ratings.current() is None:
            ratings.publish(cat["rating"].withColumn("updated_at", F.lit(None).cast("timestamp")))
        upsert.ignored_updates(updates, cat["title"]).write.mode("overwrite").parquet(f"{home}/ignored_updates")
        ratings.publish(upsert.upsert_ratings(ratings.read(), updates, cat["title"]))
    return ratings.read()


def rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating each title has had and when it held, so that ratings can be read as of any time."""
    cat = loaded_tables(spark, source_dir)
    path = f"{new_run_dir(spark, 'rating-history')}/data"
    upsert.rating_versions(cat["rating"], table(spark, source_dir, "rating_updates"), cat["title"]).write.parquet(path)
    return spark.read.parquet(path)


def daily_rating_update_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct updates and titles per UTC day of the update time, late rows included."""
    return upsert.daily_update_counts(table(spark, source_dir, "rating_updates"))


def ignored_rating_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows the upsert ignores: their raw values and whether a value is bad or the title unknown."""
    cat = loaded_tables(spark, source_dir)
    ignored = upsert.ignored_updates(table(spark, source_dir, "rating_updates"), cat["title"])
    return ignored.select("raw_tconst", "raw_averageRating", "raw_numVotes", "updated_at", "reason")


def rating_update_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late the feed runs: per arrival day, rows arriving over a day after they were
    computed and the largest delay, to size how long a stream must accept late rows."""
    return upsert.update_lateness(table(spark, source_dir, "rating_updates"))


def recently_rated_titles(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """The stored documents of titles rated in the feed's last ``days`` days, with director names and rating.

    The ids come first: only the documents of these titles are joined with people and ratings.
    """
    titles = loaded_tables(spark, source_dir)["title"]
    updates = upsert.parse_updates(table(spark, source_dir, "rating_updates")).where("usable")
    updates = updates.join(titles.select("tconst"), "tconst", "left_semi")
    day = F.to_date(F.to_utc_timestamp("updated_at", F.current_timezone()))
    last = updates.agg(F.max(day)).first()[0]
    recent = updates.where(day > F.date_sub(F.lit(last), days)).select(F.col("tconst").cast("long").alias("_id")).distinct()
    docs = title_documents(spark, source_dir).select("_id", "primaryTitle", "startYear", "genres", "directors")
    path = f"{new_run_dir(spark, 'recently-rated')}/data"
    spread(docs, docs.count(), "_id", each=WIDE_ROWS).join(recent, "_id", "left_semi").write.parquet(path)
    docs = spark.read.parquet(path)
    names = resolve_names(docs, "directors", person_documents(spark, source_dir)).withColumnRenamed("names", "director_names")
    ratings = rating_upsert(spark, source_dir).withColumn("_id", F.col("tconst").cast("long"))
    return docs.join(names, "_id", "left").join(ratings, "_id").select(
        "_id", "primaryTitle", "startYear", "genres", F.coalesce("director_names", F.array().cast("array<string>")).alias("director_names"),
        "averageRating", "numVotes", "updated_at")


def genre_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles, share of the year, votes and mean rating (by votes) of each genre in each year."""
    cat = purged_tables(spark, source_dir)
    titles = cat["title"].where("startYear is not null").select("tconst", "startYear").join(cat["rating"], "tconst", "left")
    genres = titles.join(cat["has_genre"], "tconst")
    votes = F.sum("numVotes")
    # Decimal products keep the weighted sum exact, whatever the order of the rows.
    weighted = F.sum(F.col("averageRating") * F.col("numVotes").cast("decimal(10,0)"))
    trends = genres.groupBy("genreName", "startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.coalesce(votes, F.lit(0)).alias("votes"),
        (weighted.cast("double") / F.nullif(votes, F.lit(0))).alias("mean_rating"))
    years = genres.groupBy("startYear").agg(F.count_distinct("tconst").alias("in_year"))
    return trends.join(years, "startYear").select(
        "genreName", "startYear", "titles", (F.col("titles") / F.col("in_year")).alias("share"), "votes", "mean_rating")
