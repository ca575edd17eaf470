"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["name_basics", "title_basics", "title_ratings", "title_principals", "title_crew",
          "rating_updates", "title_docs", "person_docs"]


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, float):
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return normalise(tuple(v))
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in records)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """``(equal, explanation)`` for a Spark DataFrame against a DuckDB statement."""
    got = rows_of(spark_df.collect())
    rel = con.sql(sql)
    want = rows_of(rel.fetchall())
    if [c.lower() for c in rel.columns] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra, missing = got - want, want - got
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
                   f"only spark: {list(extra.items())[:3]}; only duckdb: {list(missing.items())[:3]}")
