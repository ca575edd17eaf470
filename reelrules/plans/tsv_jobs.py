"""Tab-separated export and re-import of the raw title rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrules.plans.common import raw_catalog
from reelrules.session import new_run_dir
from reelrules.sources.tsv import read_tsv, write_tsv


def tsv_roundtrip_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write raw title rows as tab-separated text, quoting off, and read them back unchanged.

    Rows holding a null, tab, line feed or carriage return cannot be written; they are
    written to a rejects folder next to the text.
    """
    titles = raw_catalog(spark, source_dir).title_basics
    run = new_run_dir(spark, "titles-tsv")
    rejected = write_tsv(titles, f"{run}/text")
    rejected.write.parquet(f"{run}/rejected")
    return read_tsv(spark, f"{run}/text")
