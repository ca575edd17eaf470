"""Estimates stay within their stated error of the exact answers computed by DuckDB."""

from compare import duckdb_connection
from reelrules.plans import expected_sql, mining_jobs


def test_distinct_people_per_genre_within_five_percent(spark, data_root):
    source = f"{data_root}/odd"
    exact = dict(duckdb_connection(source).sql(expected_sql.CATALOG + """,
        people AS (SELECT DISTINCT h.genreName, c.nconst FROM has_genre_p h LEFT JOIN credit_p c USING (tconst))
        SELECT genreName, count(nconst) FROM people GROUP BY genreName""").fetchall())
    got = {r.genreName: r.people_estimate for r in mining_jobs.approx_distinct_people_per_genre(spark, source).collect()}
    assert got.keys() == exact.keys()
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n, (genre, got[genre], n)


def test_director_name_frequency_band(spark, data_root):
    source = f"{data_root}/sf0.1"
    exact = dict(duckdb_connection(source).sql(expected_sql.QUERIES["director_name_frequency"]).fetchall())
    got = {r.name: r.baskets_estimate for r in mining_jobs.approx_director_name_frequency(spark, source).collect()}
    assert any(c >= 505 for c in exact.values())
    for name, c in exact.items():
        if c >= 505:
            assert name in got
        if c < 495:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - exact[name]) <= 0.01 * exact[name]


def test_genre_without_credited_people_is_listed_with_zero(spark, monkeypatch):
    # Made-up catalogue for the test: one title with a credit, one genre whose only title has none.
    has_genre = spark.createDataFrame([(1, "Drama"), (2, "News")], "tconst int, genreName string")
    credit = spark.createDataFrame([(1, 7)], "tconst int, nconst int")
    empty = spark.createDataFrame([], "tconst int, nconst int")
    tables = {"has_genre": has_genre, "acts_in": credit, "directs": empty, "writes": empty, "produces": empty}
    monkeypatch.setattr(mining_jobs, "purged_tables", lambda spark, source_dir: tables)
    got = {r.genreName: r.people_estimate
           for r in mining_jobs.approx_distinct_people_per_genre(spark, "unused").collect()}
    assert got == {"Drama": 1.0, "News": 0.0}
