"""A table published in versions, so that a job can rewrite the table it reads.

Each version is a complete Parquet folder ``v=<n>``; a version counts once its ``_SUCCESS``
marker exists, and readers take the highest complete version. Publishing writes version
``n + 1`` and leaves older ones in place, so a reader never sees a half-written table.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FINISHED = "_FINISHED"
_building: dict[str, threading.Lock] = defaultdict(threading.Lock)


def built_once(spark: SparkSession, path: str, build: Callable[[str], object]) -> str:
    """The finished folder under ``path``; ``build(folder)`` makes it where there is none.

    A folder counts once ``build`` has returned and its marker is written, so a build that fails or
    stops publishes nothing, and the next call starts afresh.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    with _building[path]:
        if fs.exists(root):
            for name in sorted(status.getPath().getName() for status in fs.listStatus(root)):
                if fs.exists(hadoop.Path(f"{path}/{name}/{FINISHED}")):
                    return f"{path}/{name}"
        folder = f"{path}/{uuid.uuid4().hex[:12]}"
        build(folder)
        fs.create(hadoop.Path(f"{folder}/{FINISHED}")).close()
        return folder


def store_table(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` as Parquet with Zstandard, for tables as large as their input: these files are smaller than by default."""
    df.write.partitionBy(*partitions).parquet(path, compression="zstd")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath, jvm

    def versions(self) -> list[int]:
        fs, hpath, jvm = self._fs()
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(marker):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write the next version, or the given later one."""
        version = version or (self.current() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return version


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, built inside the JVM (no Python worker is started).

    ``schema`` is a DDL string such as ``"table_name string, rows bigint"``.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    values = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
              for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))
