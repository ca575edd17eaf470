"""Empty source tables give empty results (or zero counts), never a failure."""

import pytest

from reelrules.plans import catalog_jobs, check_jobs, document_jobs, mining_jobs, rating_jobs, stream_jobs

TABLES = ["name_basics", "title_basics", "title_ratings", "title_principals", "title_crew",
          "rating_updates", "title_docs", "person_docs"]


@pytest.fixture(scope="module")
def empty_source(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_load_gives_zero_rows(spark, empty_source):
    counts = {r.table_name: r.rows for r in catalog_jobs.load_catalog(spark, empty_source).collect()}
    assert counts == {t: (28 if t == "genre" else 0) for t in counts}
    raw = {r.table_name: r.rows for r in check_jobs.raw_row_counts(spark, empty_source).collect()}
    assert raw == dict.fromkeys(TABLES, 0)
    sizes = {r.collection: r.documents for r in document_jobs.load_document_store(spark, empty_source).collect()}
    assert sizes == {"persons": 0, "titles": 0, "ratings": 0}


@pytest.mark.parametrize("job", [
    mining_jobs.genre_rules_relational, mining_jobs.director_rules_relational,
    mining_jobs.genre_rules_documents, mining_jobs.director_rules_documents,
    mining_jobs.top_genre_rules, mining_jobs.genre_one_hot, mining_jobs.prune_director_baskets_fixpoint,
    rating_jobs.rating_upsert, stream_jobs.stream_rating_upsert, stream_jobs.stream_title_ingest,
])
def test_jobs_return_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).count() == 0
