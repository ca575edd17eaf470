"""Tab-separated text with a header, quoting and escaping off.

With quoting off a value cannot contain a tab, line feed or carriage return, and a null
cannot be told apart from its text spelling, so such rows are rejected before writing.
Values are written and read back byte for byte: each row is one line of tab-joined text,
so empty text, leading quotes and spaces, ``#``, backslashes and any Unicode survive.
A folder written here holds the data lines in part files and the header line in
``_header`` (hidden from readers that list the data files).

:func:`read_delimited` reads external header-first files such as the raw extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.sources.tables import literal_table

HEADER = "_header"


def unwritable(df: DataFrame):
    """Condition that a row cannot be written without quoting: a null, tab, LF or CR value."""
    bad = [F.col(c).isNull() | F.col(c).rlike("[\t\n\r]") for c in df.columns]
    return reduce(lambda a, b: a | b, bad)


def split_writable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows that can be written, rows that cannot)``, every value as text."""
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    cond = unwritable(text)
    return text.where(~cond), text.where(cond)


def write_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write the writable rows of ``df`` as UTF-8 lines under ``path``; returns the rejected rows."""
    spark = df.sparkSession
    ok, rejected = split_writable(df)
    ok.select(F.concat_ws("\t", *ok.columns).alias("value")).write.mode("overwrite").text(path)
    literal_table(spark, [("\t".join(df.columns),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{HEADER}")
    return rejected


def read_tsv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Read a folder written by :func:`write_tsv`; every column is text.

    ``null_value`` (for example ``\\N``) names a spelling to read as null; by default
    nothing is. A line with the wrong number of fields fails the read.
    """
    columns = spark.read.text(f"{path}/{HEADER}").first()[0].split("\t")
    parts = F.split(F.col("value"), "\t", -1)
    lines = spark.read.text(path).select(
        F.when(F.size(parts) == F.lit(len(columns)), parts)
        .otherwise(F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))).alias("f"))
    cols = [F.col("f")[i].alias(c) for i, c in enumerate(columns)]
    df = lines.select(cols)
    if null_value is not None:
        df = df.select([F.nullif(F.col(c), F.lit(null_value)).alias(c) for c in columns])
    return df


def read_delimited(spark: SparkSession, path: str, null_value: str | None = None,
                   first_column: str | None = None) -> DataFrame:
    """External tab-separated text with a header line, quoting off, every column text.

    Lines are split on tabs exactly, so empty text stays empty and quotes are ordinary characters. A
    field missing from the end of a line is null; a line with too many keeps only its first one.
    ``null_value`` names a spelling to read as null. Name the ``first_column`` where ``path`` is a folder
    of several files, of which any may hold the header.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = (lines.where(F.startswith("value", F.lit(first_column + "\t"))) if first_column else lines).first()
    if header is None:
        raise ValueError(f"no header line in {path}")
    data = lines.where(F.col("value") != F.lit(header[0]))
    data = data.select(F.regexp_replace("value", "\r$", "").alias("value"))
    columns = header[0].rstrip("\r").split("\t")
    parts = F.split(F.col("value"), "\t", -1)
    whole = F.size(parts) <= F.lit(len(columns))
    df = data.select(F.get(parts, 0).alias(columns[0]),
                     *[F.when(whole, F.get(parts, i)).alias(c) for i, c in enumerate(columns) if i])
    if null_value is not None:
        df = df.select([F.nullif(F.col(c), F.lit(null_value)).alias(c) for c in columns])
    return df
