"""Reading one large JSON array of objects from a single file, in parallel.

Spark cuts the file into blocks, and blocks into pieces that end at a closing brace. Whether a brace closes an
object or stands inside text depends on all quotes before it. So each strip of a block counts its own, the strips'
totals (one row each) give every strip its start, and the same is done for open braces. Pieces of one object are put
together again wherever they lie, and only then parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


# Pieces of a block that are counted together. Sums over all pieces of a strip are added up in one place.
STRIP = 4096


def running(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all pieces of the file before this one."""
    strip = ["block", "strip"]
    pieces = pieces.withColumn("_value", value)
    strips = pieces.groupBy(*strip).agg(F.sum("_value").alias("_total"))
    strips = strips.select(*strip, (F.sum("_total").over(Window.orderBy(*strip)) - F.col("_total")).alias("_before"))
    within = F.sum("_value").over(Window.partitionBy(*strip).orderBy("place")) - F.col("_value")
    return pieces.withColumn("_within", within).join(strips, strip).withColumn(name, F.col("_before") + F.col("_within")) \
        .drop("_value", "_within", "_before")


def braces(plain: Column) -> Column:
    """How many braces a piece opens, and whether the brace behind it closes an object (1) or stands in a text (0)."""
    bare = F.regexp_replace(plain, r'"[^"]*"', "")
    # What is left of the last text, if it goes on behind the brace.
    opened = F.regexp_replace(bare, r'(?s)".*', "")
    return F.struct((F.length(opened) - F.length(F.replace(opened, F.lit("{"), F.lit("")))).alias("opened"),
                    F.when(bare.contains('"'), 0).otherwise(1).alias("closed"))


def json_array_texts(spark: SparkSession, path: str) -> DataFrame:
    """``value``: the JSON text of every object in the array that the file at ``path`` holds.

    White space and line breaks between tokens don't matter. Objects may hold objects. Only numbers are
    sorted and summed over the file; the text of each piece joins them at the end.
    """
    place = F.monotonically_increasing_id()
    texts = spark.read.option("lineSep", "}").text(path).select(F.col("_metadata.file_block_start").alias("block"), place.alias("place"), "value")
    # Without escaped characters, every quote begins or ends a text.
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    pieces = texts.select("block", F.floor(F.col("place") / STRIP).alias("strip"), "place",
                          (F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit("")))).alias("own"),
                          braces(plain).alias("outside"), braces(F.concat(F.lit('"'), plain)).alias("inside"))
    pieces = running(pieces, F.col("own"), "quotes")
    found = F.when(F.col("quotes") % 2 == 1, F.col("inside")).otherwise(F.col("outside"))
    pieces = pieces.select("block", "strip", "place", found.alias("found")).select("block", "strip", "place", "found.*")
    pieces = running(pieces, F.col("opened") - F.col("closed"), "depth")
    ends = (F.col("closed") == 1) & (F.col("depth") + F.col("opened") == 1)
    pieces = running(pieces.withColumn("ends", ends), F.when(ends, 1).otherwise(0), "number")
    pieces = pieces.select("place", "number", ((F.col("depth") == 0) & F.col("ends")).alias("whole")).join(texts, "place")
    alone = pieces.where("whole").select("value")
    parts = pieces.where("not whole").groupBy("number").agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("parts"))
    joined = parts.select(F.array_join("parts.value", "}").alias("value"))
    # Before an object stand only brackets, commas and white space; behind the last one there is no other.
    found = alone.union(joined).where(F.instr("value", "{") > 0)
    return found.select(F.concat(F.expr("substring(value, instr(value, '{'))"), F.lit("}")).alias("value"))


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The objects of a JSON array as rows; a text that does not fit the schema fails the job."""
    parsed = json_array_texts(spark, path).select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("d"))
    return parsed.select("d.*")
