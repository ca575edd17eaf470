"""Daily counts of rating updates, kept current as (late) rows stream in.

Each micro-batch logs its distinct rows by day and recounts only the days it touched, over all
logged rows of those days, so a row arriving weeks late updates the count of its own day. Other
days are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators.upsert import daily_update_counts
from reelrules.streaming.common import (
    latest_per_key, read_batches, run_available, stream_table, write_batch,
)


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date(F.to_utc_timestamp("updated_at", F.current_timezone())))


def start_daily_count_stream(spark: SparkSession, feed_folder: str, out: str,
                             max_files_per_trigger: int | None = None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = _day(batch.distinct())
        days = [r.day for r in rows.select("day").distinct().collect()]
        write_batch(rows, f"{out}/rows", batch_id, "day")
        logged = spark.read.schema(rows.withColumn("batch_id", F.lit(0)).schema).parquet(f"{out}/rows")
        touched = logged.where((F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days)))
                               & (F.col("batch_id") <= batch_id))
        write_batch(daily_update_counts(touched.select(batch.columns)), f"{out}/counts", batch_id)

    stream = stream_table(spark, feed_folder, "rating_updates", max_files_per_trigger=max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


def current_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, f"{out}/counts", "day date, updates bigint, titles bigint")
    return latest_per_key(counts, ["day"]).drop("batch_id")
