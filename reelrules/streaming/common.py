"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A stream of the files of table ``name`` (``<name>.<fmt>`` or ``<name>/``) under ``folder``.

    New files landing in the folder arrive as new micro-batches.
    """
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir:
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}*.{fmt}").load(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path`` (below those of the columns ``within``),
    replacing it if replayed."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*within, "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch partitions under ``path``; before the first non-empty batch, an empty table.

    ``schema`` is a DDL string or a StructType of the batch rows (without ``batch_id``).
    """
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            if isinstance(schema, str):
                return spark.createDataFrame([], f"{schema}, batch_id long")
            return spark.createDataFrame([], schema.add("batch_id", "long"))
        raise


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Rows of the highest ``order`` value per key."""
    top = df.groupBy(*keys).agg(F.max(order).alias("_top"))
    return df.join(top, keys).where(F.col(order) == F.col("_top")).drop("_top")


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes everything available now, then stops; wait for it."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


__all__ = ["stream_table", "write_batch", "read_batches", "latest_per_key", "run_available"]
