"""Raw title rows as a stream: repaired, validated and quarantined, with the title table kept current.

A key's fate depends on all rows ever seen for it (a second, different row rejects the
key), so each micro-batch appends its distinct raw rows to a log and re-decides only the
keys it touched, from all their logged rows, writing their status as one partition. The
title table is the latest status per key that has no rejection reason: a title published
earlier is withdrawn once a conflicting row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.functions.parse import parse_prefixed_id
from reelrules.operators.cleaning import TITLE_COLUMNS, TITLE_TABLE_COLUMNS, title_rows
from reelrules.streaming.common import (
    latest_per_key, read_batches, run_available, stream_table, write_batch,
)


# The raw log is partitioned by a hash bucket of the key, so a micro-batch re-reads only
# the buckets of the keys it touched.
LOG_BUCKETS = 32


def _key(raw_tconst) -> F.Column:
    return F.coalesce(parse_prefixed_id(raw_tconst, "tt").cast("string"), raw_tconst)


def _bucket(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(LOG_BUCKETS)).cast("int")


def start_title_stream(spark: SparkSession, feed_folder: str, out: str,
                       max_files_per_trigger: int | None = None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = (batch.select(TITLE_COLUMNS).distinct()
                .withColumn("_key", _key(F.col("tconst"))).withColumn("bucket", _bucket(F.col("_key"))))
        (rows.repartition(LOG_BUCKETS, "bucket").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id")
         .parquet(f"{out}/raw"))
        touched = rows.select("_key", "bucket").distinct()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        log = (spark.read.parquet(f"{out}/raw")
               .where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)))
        history = log.join(touched, ["_key", "bucket"], "left_semi")
        status = title_rows(history.select(TITLE_COLUMNS)).withColumn("_key", _key(F.col("raw_tconst")))
        write_batch(status, f"{out}/status", batch_id)

    stream = stream_table(spark, feed_folder, "title_basics", max_files_per_trigger=max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


def _status_schema(spark: SparkSession):
    empty = spark.range(0).select(*[F.lit(None).cast("string").alias(c) for c in TITLE_COLUMNS])
    return title_rows(empty).withColumn("_key", F.lit(None).cast("string")).schema


def _latest_status(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out}/status", _status_schema(spark)), ["_key"])


def current_titles(spark: SparkSession, out: str) -> DataFrame:
    return _latest_status(spark, out).where(F.size("reasons") == 0).select(TITLE_TABLE_COLUMNS)


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = _latest_status(spark, out).where(F.size("reasons") > 0)
    return rows.select(*[F.col(f"raw_{c}").alias(c) for c in TITLE_COLUMNS],
                       F.explode("reasons").alias("reason"))
