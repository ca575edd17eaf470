"""Session defaults and the shared working folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew splitting,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Shuffle partitions are coalesced at run time towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming dedupe state holds every key seen; keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Bytes of shuffle per byte of compressed Parquet input, as a planning estimate.
SHUFFLE_EXPANSION = 4
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Rows that one task sorts or groups in memory: of a few numbers each, or of whole records with their text.
NARROW_ROWS = 1_000_000
WIDE_ROWS = 200_000


def build_session(master: str | None = None, app_name: str = "reelrules",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; jobs refuse to fall back to a
    machine-local folder there. In local mode (tests, a laptop) an unset value is
    replaced by a fresh temporary folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    # Spark checkpoints into a new subfolder for each session; what must last goes beside it.
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named or sc.getCheckpointDir():
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return (named or sc.getCheckpointDir()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrules-"))
    return sc.getCheckpointDir().rstrip("/")


def home_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """The lasting folder for ``name`` of one source folder; later sessions find it again."""
    source = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return f"{shared_dir(spark)}/reelrules/{hashlib.sha1(source.encode()).hexdigest()[:12]}/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, rows: int, *keys: str, each: int = NARROW_ROWS) -> DataFrame:
    """``df`` dealt out by ``keys``, in tasks of about ``each`` of its ``rows``.

    Adaptive execution joins shuffle partitions by their compressed size. Rows of ids shrink so much there that the
    joined ones exceed a task's memory and are sorted on disk; a number of partitions that is given stays.
    """
    tasks = -(-rows // each)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:  # joined ones are small enough
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's content summary."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def size_shuffles(spark: SparkSession, source_dir: str) -> int:
    """Set the number of shuffle partitions from the size of the input.

    Aims at ``TARGET_PARTITION_BYTES`` per partition for the largest shuffle (estimated
    as ``SHUFFLE_EXPANSION`` times the input), never below twice the default parallelism;
    adaptive execution coalesces the partitions of smaller shuffles. Returns the number.
    """
    estimate = input_bytes(spark, source_dir) * SHUFFLE_EXPANSION
    floor = 2 * spark.sparkContext.defaultParallelism
    partitions = max(floor, -(-estimate // TARGET_PARTITION_BYTES))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return partitions
