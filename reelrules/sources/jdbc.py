"""Reading a catalogue table, or a query's result, from a relational database over JDBC.

The read is split into ``num_partitions`` ranges of a numeric column, one connection per
range, so executors read in parallel. Bounds default to the column's minimum and maximum,
fetched with one small aggregate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A table (``table``) or query result (``query``) as a DataFrame, read in parallel ranges."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS q"
    options = dict(properties or {})
    options.update({"url": url, "fetchsize": str(fetch_size)})
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc").options(**options)
                      .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                       f"FROM {source}").load().first())
            lower_bound = bounds[0] if lower_bound is None else lower_bound
            upper_bound = bounds[1] if upper_bound is None else upper_bound
        if lower_bound is None:
            return spark.read.format("jdbc").options(**options).option("dbtable", source).load()
        options.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                        "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return spark.read.format("jdbc").options(**options).option("dbtable", source).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Write a DataFrame to a database table, one connection per partition."""
    (df.write.format("jdbc").options(**(properties or {})).option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode(mode).save())
