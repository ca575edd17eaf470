"""Plan shape: jobs stay in the JVM, never pair rows without a key, and push filters to the scan."""

import re

import pytest
from pyspark.sql import functions as F

from reelrules.operators import baskets, catalog, cleaning, genre_prediction, nesting
from reelrules.plans import catalog_jobs, check_jobs, document_jobs, mining_jobs, people_jobs, rating_jobs
from reelrules.plans.common import purged_tables, raw_catalog
from reelrules.session import NARROW_ROWS
from reelrules.sources.json_array import json_array_texts
from reelrules.sources.raw import RAW_COLUMNS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    mining_jobs.director_baskets, mining_jobs.prune_director_baskets, mining_jobs.genre_one_hot,
    mining_jobs.approx_distinct_people_per_genre, check_jobs.foreign_key_violations,
    check_jobs.type_length_violations, document_jobs.resolve_director_names,
    rating_jobs.daily_rating_update_counts, catalog_jobs.load_reconciliation,
])
def test_no_python_or_pairing_operators(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_title_documents_aggregate_once_then_join(spark, data_root):
    cat = purged_tables(spark, f"{data_root}/sf0.001")
    docs = nesting.title_documents(cat["title"], cat["has_genre"], {t: cat[t] for t in nesting.PEOPLE_FIELDS})
    plan = _plan(docs)
    assert plan.count("Exchange hashpartitioning") <= 2, plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    raw = raw_catalog(spark, f"{data_root}/sf0.001")
    plan = _plan(cleaning.credit_candidates(raw.title_crew, raw.title_principals, "directs"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,director)]" in plan
    assert "ReadSchema: struct<tconst:string,nconst:string,category:string>" in plan


@pytest.fixture
def no_broadcast(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.fixture
def small_broadcasts(spark):
    """Joins are planned as if the tables of a test were large, and what takes less than 20 kB small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20000")
    yield
    spark.conf.set(name, before)


def test_rows_of_few_adult_titles_are_removed_without_a_shuffle(spark, tmp_path, small_broadcasts):
    spark.range(50_000).selectExpr("cast(id as int) as tconst", "md5(cast(id as string)) as primaryTitle", "id = 7 as isAdult") \
        .write.parquet(f"{tmp_path}/title")
    adult = catalog.adult_titles(spark.read.parquet(f"{tmp_path}/title"), f"{tmp_path}/adult")
    rest = spark.range(50_000).selectExpr("cast(id as int) as tconst").join(adult, "tconst", "left_anti")
    assert "Exchange hashpartitioning" not in _plan(rest)
    assert rest.count() == 49_999 and rest.where("tconst = 7").isEmpty()


def test_few_frequent_items_leave_the_baskets_in_place(spark, small_broadcasts):
    rows = spark.range(50_000).selectExpr("id as basket", "array('a', 'b', md5(cast(id as string))) as items")
    pruned = baskets.prune_once(rows, "basket", 2)
    assert "Exchange hashpartitioning(item#" not in _plan(pruned)
    assert pruned.count() == 50_000 and [r[0] for r in pruned.select("items").distinct().collect()] == [["a", "b"]]


def test_raw_rows_are_shuffled_once(spark, no_broadcast):
    raw = {name: spark.createDataFrame([tuple("x" for _ in columns)], columns) for name, columns in RAW_COLUMNS.items()}
    for rows in (cleaning.title_rows(raw["title_basics"]), cleaning.person_rows(raw["name_basics"])):
        assert _plan(rows).count("Exchange") == 1
    titles, people = spark.createDataFrame([(1,)], "tconst int"), spark.createDataFrame([(1,)], "nconst int")
    credits = cleaning.checked_credits(raw["title_crew"], raw["title_principals"], titles, people)
    # One for each key of the credits, and one for each of their parents.
    assert _plan(credits).count("Exchange") == 4


def test_genre_scores_are_spelt_out_where_they_are_summed(spark, no_broadcast):
    title = spark.createDataFrame([(1, "movie", 2000, None, 90)], "tconst int, titleType string, startYear int, endYear int, runtimeMinutes int")
    genres, credits = spark.createDataFrame([(1, "Drama")], "tconst int, genreName string"), spark.createDataFrame([(1, 5)], "tconst int, nconst int")
    plan = _plan(genre_prediction.predict_genres(title, genres, credits, F.col("tconst") % 10 == 7))
    assert "Exchange" not in plan[:plan.index("Generate inline")], plan


def test_json_pieces_are_counted_without_their_text(spark, tmp_path):
    (tmp_path / "array.json").write_text('[{"a": 1}, {"a": "}"}]')

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    found = nodes(json_array_texts(spark, str(tmp_path / "array.json"))._jdf.queryExecution().optimizedPlan())
    carried = [node.output().mkString(" ") for node in found if node.nodeName() == "Window"]
    assert carried and not [columns for columns in carried if re.search(r"\bvalue#", columns)]


def test_large_credits_are_not_joined_into_few_tasks(spark):
    pairs = spark.createDataFrame([("directs", 1, 5, None, None), ("writes", 2, 5, None, None)],
                                  "credit_table string, tconst int, nconst int, raw_tconst string, raw_nconst string")
    titles, people = spark.createDataFrame([(1,)], "tconst int"), spark.createDataFrame([(5,)], "nconst int")
    marked = cleaning.mark_parents(pairs, titles, people, rows=9 * NARROW_ROWS)
    assert marked.rdd.getNumPartitions() == 9
    assert sorted(map(tuple, marked.select("tconst", "missing", "kept").collect())) == [(1, [], True), (2, ["title"], False)]


def test_title_children_become_sets_once_they_are_together(spark, data_root):
    cat = purged_tables(spark, f"{data_root}/sf0.001")
    plan = _plan(nesting.title_documents(cat["title"], cat["has_genre"], {t: cat[t] for t in nesting.PEOPLE_FIELDS}))
    assert "ObjectHashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):], plan


def test_collaborators_are_counted_behind_one_shuffle(spark, data_root):
    plan = _plan(people_jobs.closest_collaborators(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1, plan


def test_only_recently_rated_documents_are_joined(spark, data_root):
    read = rating_jobs.recently_rated_titles(spark, f"{data_root}/sf0.001").inputFiles()
    assert not [file for file in read if "/documents/titles/" in file]
