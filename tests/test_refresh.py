"""Bringing a stored catalogue up to date."""

import pytest
from pyspark.sql import functions as F

from reelrules.operators import refresh
from reelrules.operators.catalog import TABLES, ConstraintError, build_tables, purge_adult_titles
from reelrules.operators.integrity import TABLE_RULES
from reelrules.operators.refresh import CatalogStore
from reelrules.session import new_run_dir
from reelrules.sources.raw import RawCatalog, read_raw_table


@pytest.fixture(scope="module")
def extracts(spark, data_root):
    """Two extracts of one catalogue: titles come, go, change and turn adult."""
    names = ["name_basics", "title_basics", "title_ratings", "title_principals", "title_crew"]
    raw = {n: read_raw_table(spark, f"{data_root}/odd", n).cache() for n in names}
    last = F.right("tconst", F.lit(1))
    later = raw["title_basics"].where(last != "1").withColumn("titleType", F.when(last == "2", "video").otherwise(F.col("titleType")))
    later = later.withColumn("isAdult", F.when((last == "3") & (F.col("isAdult") == "0"), "1").otherwise(F.col("isAdult")))
    return RawCatalog(**raw | {"title_basics": raw["title_basics"].where(last != "0")}), RawCatalog(**raw | {"title_basics": later})


def contents(catalog):
    return {t: {tuple(r[c] for c in TABLE_RULES[t]["key"]): tuple(r) for r in catalog[t].collect()} for t in TABLES}


def test_first_load_is_counted_without_a_comparison(spark, extracts, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "table_changes", None)
    counts = {r.table_name: tuple(r)[1:] for r in CatalogStore(spark, f"{tmp_path}/store").refresh(extracts[0]).collect()}
    assert counts["genre"] == (28, 0, 0, 0) and counts["title"][0] > 0


def test_refreshed_catalogue_equals_a_fresh_load(spark, extracts, tmp_path, monkeypatch):
    store = CatalogStore(spark, f"{tmp_path}/store")
    assert store.current() is None
    first = {r.table_name: r for r in store.refresh(extracts[0]).collect()}
    before = contents(store.current())
    assert all(first[t].inserted == len(before[t]) and first[t].unchanged == 0 for t in TABLES)

    def fail(*_):
        raise ConstraintError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "verify", fail)
        with pytest.raises(ConstraintError):
            store.refresh(extracts[1])
    assert contents(store.current()) == before

    changes = {r.table_name: tuple(r)[1:] for r in store.refresh(extracts[1]).collect()}
    after = contents(CatalogStore(spark, f"{tmp_path}/store").current())
    out = new_run_dir(spark, "fresh")
    assert after == contents(purge_adult_titles(build_tables(spark, extracts[1], f"{out}/loaded"), f"{out}/purged"))
    for t in TABLES:
        old, new = before[t], after[t]
        kept = [k for k in new if k in old]
        same = sum(old[k] == new[k] for k in kept)
        assert changes[t] == (len(new) - len(kept), len(kept) - same, len(old) - len(kept), same), t
    assert all(changes["title"]) and changes["rating"][2] > 0

    states = store._published()
    again = store.refresh(extracts[1]).collect()
    assert all(r.inserted == r.updated == r.deleted == 0 for r in again) and store._published() == states
