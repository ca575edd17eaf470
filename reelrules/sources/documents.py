"""Document collections stored as folders of Parquet (or JSON Lines) files.

A collection is written by all executors in parallel; replacing a collection is an
overwrite, appending adds files. The resumable load writes a collection in chunks keyed by
a hash of the document id, recording each finished chunk durably, so a stopped load
resumes without rewriting finished chunks and a chunk interrupted halfway is rewritten
whole (dynamic partition overwrite), never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelrules.sources.tables import literal_table


class DocumentCollection:
    """A named collection of documents under ``path``."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path.rstrip("/"), fmt

    def _writer(self, docs: DataFrame, mode: str):
        writer = docs.write.mode(mode).format(self.fmt)
        if self.fmt == "json":
            writer = writer.option("ignoreNullFields", True)
        return writer

    def append(self, docs: DataFrame) -> None:
        self._writer(docs, "append").save(self.path)

    def replace(self, docs: DataFrame) -> None:
        self._writer(docs, "overwrite").save(self.path)

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path)

    def count(self) -> int:
        try:
            return self.read().count()
        except Exception as exc:  # a collection never written holds no documents
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0
            raise


def write_checked(docs: DataFrame, invalid, collection: "DocumentCollection",
                  mode: str = "append") -> dict[str, int]:
    """Write ``docs`` while counting, in the same pass, the rows written and those ``invalid``.

    Returns ``{"rows": written, "invalid": rule-breaking rows}``. The caller decides what an
    invalid document means (the document jobs fail and publish nothing).
    """
    from pyspark.sql import Observation
    seen = Observation("documents")
    observed = docs.observe(seen, F.count(F.lit(1)).alias("rows"),
                            F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid"))
    if mode == "append":
        collection.append(observed)
    else:
        collection.replace(observed)
    got = seen.get
    return {"rows": int(got.get("rows") or 0), "invalid": int(got.get("invalid") or 0)}


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet", where=None,
                   fields: list[str] | None = None) -> DataFrame:
    """Read a collection with an optional filter and projection (pushed to the scan)."""
    docs = spark.read.format(fmt).load(path)
    if where is not None:
        docs = docs.where(where)
    if fields:
        docs = docs.select(*fields)
    return docs


def export_json(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines, keeping null fields as JSON null."""
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(path)


STAGED = -1  # progress marker: the input has been staged by chunk


def resumable_load(docs: DataFrame, collection: str, progress: str, chunks: int = 16,
                   chunks_per_step: int = 4, stop_after: int | None = None,
                   staging: str | None = None) -> int:
    """Load ``docs`` into ``collection`` chunk by chunk, recording finished chunks in ``progress``.

    Documents go to chunk ``pmod(xxhash64(_id), chunks)``. The input is computed and staged
    once, partitioned by chunk (under ``staging``, default next to ``progress``); each step
    then reads only its chunks' partitions. A rerun skips chunks already recorded; a chunk
    that was being written when the load stopped is overwritten whole. ``stop_after``
    (steps) simulates a stop. Returns the number of steps run.
    """
    spark = docs.sparkSession
    staging = staging or f"{progress.rstrip('/')}_staging"
    try:
        done = {r[0] for r in spark.read.parquet(progress).select("chunk").distinct().collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        done = set()
    if STAGED not in done:
        (docs.withColumn("chunk", F.pmod(F.xxhash64("_id"), F.lit(chunks)).cast("int"))
         .write.mode("overwrite").partitionBy("chunk").parquet(staging))
        literal_table(spark, [(STAGED,)], "chunk int").write.mode("append").parquet(progress)
    todo = [c for c in range(chunks) if c not in done]
    # An explicit schema lets an empty staging (no input rows, no files) read as empty.
    schema = StructType([*docs.schema.fields, StructField("chunk", IntegerType())])
    staged = spark.read.schema(schema).parquet(staging)
    steps = 0
    for start in range(0, len(todo), chunks_per_step):
        if stop_after is not None and steps >= stop_after:
            break
        wave = todo[start:start + chunks_per_step]
        (staged.where(F.col("chunk").isin(wave)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("chunk").parquet(collection))
        literal_table(spark, [(c,) for c in wave], "chunk int").write.mode("append").parquet(progress)
        steps += 1
    return steps
