"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import compare, duckdb_connection
from reelrules.plans import (
    catalog_jobs, check_jobs, document_jobs, mining_jobs, people_jobs, rating_jobs, expected_sql, stream_jobs,
    tsv_jobs,
)

MODULES = [catalog_jobs, check_jobs, document_jobs, mining_jobs, people_jobs, rating_jobs, stream_jobs,
           tsv_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = sorted(expected_sql.QUERIES)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def con(odd):
    return duckdb_connection(odd)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql_on_dirty_tables(spark, odd, con, name):
    ok, why = compare(job(name)(spark, odd), con, expected_sql.QUERIES[name])
    assert ok, why


@pytest.mark.parametrize("name", ["genre_rules_relational", "clean_title", "title_documents",
                                  "foreign_key_violations"])
def test_job_matches_expected_sql_on_smallest_scale(spark, data_root, name):
    source = f"{data_root}/sf0.001"
    ok, why = compare(job(name)(spark, source), duckdb_connection(source), expected_sql.QUERIES[name])
    assert ok, why


PEOPLE_JOBS = [
    "actor_rules_relational", "director_itemsets", "director_rules_by_id", "director_rules_documents",
    "director_rules_documents_none_names", "director_rules_relational", "frequent_director_names",
    "producer_itemsets", "producer_rules_documents", "producer_rules_relational", "prune_director_baskets",
    "top_director_rules", "writer_rules_relational",
]


@pytest.mark.parametrize("name", PEOPLE_JOBS)
def test_people_jobs_find_something_at_a_low_threshold(spark, odd, con, name):
    """At the default threshold these small tables give no rows, and nothing would be compared."""
    sql = expected_sql.QUERIES[name]
    assert ">= 500" in sql
    sql = sql.replace(">= 500", ">= 4")
    assert con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0] > 0
    ok, why = compare(job(name)(spark, odd, min_count=4), con, sql)
    assert ok, why
