"""Principal credits as a stream into the four credit tables.

Crew-list credits are static and written once. Each principal micro-batch is parsed into distinct
``(credit_table, tconst, nconst)``, key-checked against the static title and person keys, freed of
pairs that the crew lists already give, and appended as one partition; orphans go to their own
partitions. The stream itself remembers nothing: a credit that arrives again in a later batch is
folded away when the table is read, so its state does not grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators.cleaning import (
    labelled_crew_pairs, labelled_principal_pairs, parse_credit_pairs,
)
from reelrules.sources.tables import built_once
from reelrules.streaming.common import read_batches, run_available, stream_table, write_batch

CREDIT_SCHEMA = "credit_table string, tconst int, nconst int"


def label_principals(principals: DataFrame) -> DataFrame:
    """``(credit_table, tconst, nconst)`` with parsed ids for principal rows of the four tables."""
    return parse_credit_pairs(labelled_principal_pairs(principals))


def crew_credits(crew: DataFrame) -> DataFrame:
    return parse_credit_pairs(labelled_crew_pairs(crew)).distinct()


def start_credit_stream(spark: SparkSession, feed_folder: str, crew: DataFrame, titles: DataFrame,
                        people: DataFrame, out: str, max_files_per_trigger: int | None = None):
    title_keys, person_keys = titles.select("tconst"), people.select("nconst")
    def known(df: DataFrame) -> DataFrame:
        return df.join(title_keys, "tconst", "left_semi").join(person_keys, "nconst", "left_semi")

    stored = built_once(spark, f"{out}/crew", lambda folder: known(crew_credits(crew))
                        .select("credit_table", "tconst", "nconst").write.parquet(f"{folder}/pairs"))
    crew_pairs = spark.read.parquet(f"{stored}/pairs")

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct().join(crew_pairs, ["credit_table", "tconst", "nconst"], "left_anti")
        write_batch(known(fresh).select("credit_table", "tconst", "nconst"), f"{out}/stream", batch_id)
        orphans = fresh.join(known(fresh).select("credit_table", "tconst", "nconst"),
                             ["credit_table", "tconst", "nconst"], "left_anti")
        write_batch(orphans.select("credit_table", "tconst", "nconst"), f"{out}/orphans", batch_id)

    stream = stream_table(spark, feed_folder, "title_principals",
                          max_files_per_trigger=max_files_per_trigger)
    return run_available(label_principals(stream).writeStream.foreachBatch(apply), f"{out}/checkpoint")


def current_credits(spark: SparkSession, out: str) -> DataFrame:
    streamed = read_batches(spark, f"{out}/stream", CREDIT_SCHEMA).drop("batch_id").distinct()
    return spark.read.schema(CREDIT_SCHEMA).parquet(f"{out}/crew/*/pairs").unionByName(streamed)
