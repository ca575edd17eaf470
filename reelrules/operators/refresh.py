"""A stored catalogue that is brought up to date with newer extracts.

The store keeps complete states of the nine tables. A new state is built beside the old one, verified, compared
with it key by key, and published by creating one small file, so readers see all nine tables change at once. A
build that fails, or breaks a rule, publishes nothing. Older states stay; delete them when nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.operators.catalog import TABLES, Catalog, build_tables, purge_adult_titles, run_concurrently, verify
from reelrules.operators.integrity import TABLE_RULES
from reelrules.sources.raw import RawCatalog
from reelrules.sources.tables import literal_table

CHANGES = ["inserted", "updated", "deleted", "unchanged"]


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """The key and ``change`` of every row of two versions of a table with unique keys.

    Null equals null, and text compares exactly.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        values = [F.col(c) for c in after.columns if c not in key]
        return table.select(*key, F.struct(F.lit(True).alias("present"), *values).alias(name))

    change = (F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted")
              .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("updated"))
    return side(before, "before").join(side(after, "after"), key, "full_outer").select(*key, change.alias("change"))


class CatalogStore:
    """The catalogue stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _published(self) -> dict[int, str]:
        """The folder of each published state, named by the files ``published/<number>.<folder>``."""
        folder = self._hadoop.Path(f"{self.path}/published")
        if not self._files.exists(folder):
            return {}
        names = [x.getPath().getName().split(".") for x in self._files.listStatus(folder)]
        return {int(number): state for number, state in names}

    def _state(self, folder: str) -> Catalog:
        return Catalog(self.spark, lambda part: f"{self.path}/{folder}/{'loaded' if part == 'people' else 'purged'}/{part}")

    def current(self) -> Catalog | None:
        """The tables as they were last published, or None before the first load."""
        states = self._published()
        return self._state(states[max(states)]) if states else None

    def refresh(self, raw: RawCatalog) -> DataFrame:
        """Bring the tables to what a load of ``raw`` alone gives, and count each table's changed keys.

        Children of titles that are gone, or adult, go with them. Where nothing differs, nothing is published.
        """
        states, folder = self._published(), uuid.uuid4().hex[:12]
        loaded = build_tables(self.spark, raw, f"{self.path}/{folder}/loaded")
        purge_adult_titles(loaded, f"{self.path}/{folder}/purged")
        new = self._state(folder)
        tables = {t: new[t] for t in TABLES}
        verify(TABLES, tables)
        old = self.current()
        found = run_concurrently({t: lambda t=t: dict(
            table_changes(old[t], tables[t], TABLE_RULES[t]["key"]).groupBy("change").count().collect())
            for t in TABLES}) if old else {t: {"inserted": rows} for t, rows in new.counts().items()}
        if old is None or any(set(x) - {"unchanged"} for x in found.values()):
            self._publish(max(states, default=0) + 1, folder)
        return literal_table(self.spark, [(t, *(found[t].get(c, 0) for c in CHANGES)) for t in TABLES],
                             "table_name string, " + ", ".join(f"{c} bigint" for c in CHANGES))

    def _publish(self, number: int, folder: str) -> None:
        if number in self._published():
            raise RuntimeError("the catalogue was refreshed by another job meanwhile; refresh again")
        self._files.create(self._hadoop.Path(f"{self.path}/published/{number}.{folder}"), False).close()
