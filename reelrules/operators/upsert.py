"""Merging a feed of rating revisions into the rating table.

The merge is "latest usable update wins": per title the update with the greatest
``(updated_at, numVotes, averageRating)`` replaces the table's row or inserts one. Taking
a maximum is commutative and idempotent, so arrival order, late rows and re-deliveries do
not matter, and the per-title maximum is a map-side combined aggregate (a title with many
updates never gathers them in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrules.functions.parse import null_if_missing, parse_int, parse_prefixed_id, parse_rating

UPDATE_ORDER = ["updated_at", "numVotes", "averageRating"]


def parse_updates(updates: DataFrame) -> DataFrame:
    """Typed updates with an ``usable`` flag (title key and value checks, not existence)."""
    tconst = parse_prefixed_id(F.col("tconst"), "tt")
    rating = parse_rating(null_if_missing(F.col("averageRating")))
    votes = parse_int(null_if_missing(F.col("numVotes")))
    usable = (tconst.isNotNull() & rating.isNotNull() & (rating >= 0) & (rating <= 10)
              & votes.isNotNull() & (votes >= 0) & F.col("updated_at").isNotNull())
    return updates.select(
        F.col("tconst").alias("raw_tconst"), F.col("averageRating").alias("raw_averageRating"),
        F.col("numVotes").alias("raw_numVotes"), tconst.alias("tconst"),
        F.when(usable, rating.cast("decimal(3,1)")).alias("averageRating"),
        votes.alias("numVotes"), "updated_at", F.coalesce(usable, F.lit(False)).alias("usable"))


def winning_updates(updates: DataFrame, title_keys: DataFrame) -> DataFrame:
    """The latest valid update of each title that exists.

    The maximum comes first: it is combined before the shuffle, so the join with the titles
    gets one row a title, however many updates a title has.
    """
    winners = latest_updates(parse_updates(updates).where("usable"))
    return winners.join(title_keys.select("tconst"), "tconst", "left_semi")


def ignored_updates(updates: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Updates the merge ignores, as they came, with the reason: ``bad_value`` or ``unknown_title``."""
    parsed = parse_updates(updates)
    unknown = parsed.where("usable").join(title_keys.select("tconst"), "tconst", "left_anti")
    return (parsed.where(~F.col("usable")).withColumn("reason", F.lit("bad_value"))
            .unionByName(unknown.withColumn("reason", F.lit("unknown_title"))))


def latest_updates(usable: DataFrame) -> DataFrame:
    """The winning update per title."""
    best = usable.groupBy("tconst").agg(F.max(F.struct(*UPDATE_ORDER)).alias("w"))
    return best.select("tconst", *[F.col(f"w.{c}").alias(c) for c in UPDATE_ORDER])


def merge_ratings(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners replace or insert rows of ``base``; untouched rows keep a null ``updated_at``."""
    b = base.select("tconst", "averageRating", "numVotes")
    merged = b.join(winners.select("tconst", F.col("averageRating").alias("new_rating"),
                                   F.col("numVotes").alias("new_votes"), "updated_at"),
                    "tconst", "full_outer")
    replaced = F.col("updated_at").isNotNull()
    return merged.select(
        "tconst",
        F.when(replaced, F.col("new_rating")).otherwise(F.col("averageRating")).alias("averageRating"),
        F.when(replaced, F.col("new_votes")).otherwise(F.col("numVotes")).alias("numVotes"),
        "updated_at")


def upsert_ratings(base: DataFrame, updates: DataFrame, title_keys: DataFrame) -> DataFrame:
    """The rating table after merging the raw ``updates`` feed."""
    return merge_ratings(base, winning_updates(updates, title_keys))


def rating_versions(base: DataFrame, updates: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Every rating a title has had, numbered in order, with the period in which it held.

    Rows are numbered within each title and day first; the days of a title, at most one row
    each, then give every day its offset. So the updates of a popular title are spread over
    as many tasks as it has days.
    """
    usable = parse_updates(updates).where("usable")
    latest = usable.groupBy("tconst", "updated_at").agg(F.max(F.struct("numVotes", "averageRating")).alias("w"))
    latest = latest.join(title_keys.select("tconst"), "tconst", "left_semi").select(
        "tconst", "w.averageRating", "w.numVotes", F.col("updated_at").alias("valid_from"),
        F.floor(F.unix_micros("updated_at") / DAY_MICROS).alias("day"))
    # The base row has no time of its own and comes before every update.
    start = base.select("tconst", "averageRating", "numVotes", F.lit(None).cast("timestamp").alias("valid_from"),
                        F.lit(-(2**62)).alias("day"))
    rows = start.unionByName(latest)
    by_day = Window.partitionBy("tconst").orderBy("day")
    days = rows.groupBy("tconst", "day").agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"))
    days = days.select("tconst", "day", (F.sum("n").over(by_day) - F.col("n")).alias("before"),
                       F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("tconst", "day").orderBy("valid_from")
    rows = rows.withColumn("place", F.row_number().over(within)).withColumn("next", F.lead("valid_from").over(within))
    return rows.join(days, ["tconst", "day"]).select(
        "tconst", (F.col("before") + F.col("place")).cast("int").alias("version"), "averageRating", "numVotes",
        "valid_from", F.coalesce("next", "next_day").alias("valid_to"))


def daily_update_counts(updates: DataFrame) -> DataFrame:
    """Per UTC day of ``updated_at``: distinct update rows and distinct titles."""
    # Shift the session-zone wall clock to UTC first, so the day does not depend on the session.
    utc = F.to_utc_timestamp("updated_at", F.current_timezone())
    rows = updates.distinct().withColumn("day", F.to_date(utc))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("updates"),
                                   F.count_distinct("tconst").alias("titles"))


DAY_MICROS = 86_400_000_000


def update_lateness(updates: DataFrame) -> DataFrame:
    """Per UTC day of arrival: distinct rows, rows arriving over a day after ``updated_at``,
    and the largest delay in microseconds."""
    rows = updates.distinct()
    delay = F.unix_micros("received_at") - F.unix_micros("updated_at")
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(delay > F.lit(DAY_MICROS), 1)).alias("late_updates"),
        F.max(delay).alias("max_delay_micros"))
