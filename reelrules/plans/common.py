"""Shared plumbing for the jobs: reading sources, and the catalogue that lasts between runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelrules.operators.catalog import PART_INPUTS, Catalog, build_part, purge_part
from reelrules.session import home_dir
from reelrules.sources.raw import RawCatalog, read_table, stored_as
from reelrules.sources.tables import built_once

# To be raised when tables are built in another way, so that stored ones are not used any longer.
LAYOUT = 2


def fingerprint(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """Digest of the name, size and time of every file of some tables, to notice changed input."""
    found: list = [LAYOUT]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(stored_as(spark, source_dir, name)[0])
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        listed = []
        while files.hasNext():
            file = files.next()
            listed.append((file.getPath().getName(), file.getLen(), file.getModificationTime()))
        found += [name, sorted(listed)]
    return hashlib.sha1(repr(found).encode()).hexdigest()[:12]


def state_dir(spark: SparkSession, source_dir: str, name: str, inputs: list[str]) -> str:
    """The lasting folder of a job's state over the present content of its inputs."""
    return f"{home_dir(spark, source_dir, name)}/{fingerprint(spark, source_dir, inputs)}"


def raw_catalog(spark: SparkSession, source_dir: str) -> RawCatalog:
    return RawCatalog.read(spark, source_dir)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def loaded_tables(spark: SparkSession, source_dir: str) -> Catalog:
    """The nine tables before the adult purge.

    A part is built when one of its tables is first read, and stays in the shared folder: later
    jobs and sessions read it until its extracts change.
    """
    def folder(part: str) -> str:
        return built_once(spark, state_dir(spark, source_dir, f"catalog/{part}", PART_INPUTS[part]),
                          lambda out: build_part(part, raw_catalog(spark, source_dir), catalog, out))

    catalog = Catalog(spark, folder)
    return catalog


def purged_tables(spark: SparkSession, source_dir: str) -> Catalog:
    """The nine tables after the adult purge: the published catalogue."""
    loaded = loaded_tables(spark, source_dir)

    def folder(part: str) -> str:
        if part == "people":
            return loaded.folder(part)
        return built_once(spark, state_dir(spark, source_dir, f"catalog/purged-{part}", PART_INPUTS[part]),
                          lambda out: purge_part(part, loaded, out))

    return Catalog(spark, folder)
