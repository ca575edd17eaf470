"""The rating update feed as a stream, upserted into the rating table.

Each micro-batch keeps the usable updates of known titles and writes the batch's winner per
title as a change partition. The rating table is the base table merged with the winner
over all change partitions; since the winner is a maximum, late rows count whenever they
arrive, re-deliveries change nothing, and batch order does not matter. Winners are folded into one
row a title from time to time, after which only later change partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.operators import upsert
from reelrules.sources.tables import VersionedTable
from reelrules.streaming.common import read_batches, run_available, stream_table, write_batch

CHANGE_SCHEMA = "tconst int, updated_at timestamp, numVotes int, averageRating decimal(3,1)"


def start_rating_stream(spark: SparkSession, feed_folder: str, base: DataFrame, titles: DataFrame,
                        out: str, max_files_per_trigger: int | None = None):
    """Run the feed under ``feed_folder`` through to ``out/changes`` (checkpoint ``out/checkpoint``)."""
    title_keys = titles.select("tconst")

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = upsert.winning_updates(batch, title_keys)
        write_batch(winners.select("tconst", *upsert.UPDATE_ORDER), f"{out}/changes", batch_id)
        write_batch(upsert.ignored_updates(batch, title_keys), f"{out}/ignored", batch_id)

    stream = stream_table(spark, feed_folder, "rating_updates", max_files_per_trigger=max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


def current_ratings(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """The rating table: ``base`` with every change partition under ``out`` merged in."""
    return upsert.merge_ratings(base, _winners(spark, out)[0])


def _winners(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    """The winning update of each title so far, and the last batch that it covers."""
    changes = read_batches(spark, f"{out}/changes", CHANGE_SCHEMA)
    last = changes.agg(F.max("batch_id")).first()[0]
    folded = VersionedTable(spark, f"{out}/folded")
    if (version := folded.current()) is None:
        return upsert.latest_updates(changes), -1 if last is None else last
    # A version's number is the last batch in it, plus one.
    later = changes.where(F.col("batch_id") >= version).drop("batch_id")
    return upsert.latest_updates(folded.read().unionByName(later)), last


def compact_ratings(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """Fold the change partitions, and publish the rating table with them merged in.

    Without new changes the published version stays.
    """
    winners, last = _winners(spark, out)
    table, folded = VersionedTable(spark, f"{out}/rating"), VersionedTable(spark, f"{out}/folded")
    if table.current() is None or (folded.current() or 0) <= last:
        # The winners come last: where they are stored, the table is up to date.
        table.publish(upsert.merge_ratings(base, winners))
        if last >= 0:
            folded.publish(winners, last + 1)
    return table.read()
