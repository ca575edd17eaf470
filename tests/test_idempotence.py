"""Reruns over the same input leave the same results."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelrules.operators import upsert
from reelrules.plans import catalog_jobs, document_jobs, rating_jobs, stream_jobs
from reelrules.plans.common import loaded_tables
from reelrules.sources.documents import resumable_load
from reelrules.sources.tables import built_once


def test_document_store_is_filled_once(spark, data_root):
    source = f"{data_root}/odd"
    first = {r.collection: r.documents for r in document_jobs.load_document_store(spark, source).collect()}
    files = set(document_jobs.title_documents(spark, source).inputFiles())
    second = {r.collection: r.documents for r in document_jobs.load_document_store(spark, source).collect()}
    assert first == second and first["titles"] > 0
    assert set(document_jobs.title_documents(spark, source).inputFiles()) == files
    assert document_jobs.title_documents(spark, source).groupBy("_id").count().where("count > 1").count() == 0


def test_failed_build_publishes_nothing(spark, tmp_path):
    def fail(folder):
        spark.range(3).write.parquet(f"{folder}/rows")
        raise ValueError("bad rows")

    with pytest.raises(ValueError):
        built_once(spark, f"{tmp_path}/table", fail)
    good = built_once(spark, f"{tmp_path}/table", lambda folder: spark.range(5).write.parquet(f"{folder}/rows"))
    assert built_once(spark, f"{tmp_path}/table", fail) == good
    assert spark.read.parquet(f"{good}/rows").count() == 5


def test_jobs_continue_where_they_stopped(spark, data_root, monkeypatch, tmp_path):
    """A stopped document load and a finished stream: the same call goes on from what is stored."""
    # A folder of its own, for which no other test has stored anything.
    source, steps = str(shutil.copytree(f"{data_root}/odd", tmp_path / "odd")), []

    def load(*args, stop_after=None):
        steps.append(resumable_load(*args, stop_after=stop_after))

    monkeypatch.setattr(document_jobs, "resumable_load", lambda *args: load(*args, stop_after=1))
    part = document_jobs.resumable_document_load(spark, source).count()
    monkeypatch.setattr(document_jobs, "resumable_load", load)
    whole = document_jobs.resumable_document_load(spark, source)
    assert steps == [1, 3] and 0 < part < whole.count() and whole.where("copies != 1").isEmpty()

    counts = stream_jobs.stream_daily_rating_update_counts(spark, source)
    again = stream_jobs.stream_daily_rating_update_counts(spark, source)
    assert set(again.inputFiles()) == set(counts.inputFiles())
    assert rating_jobs.rating_upsert(spark, source).inputFiles() == rating_jobs.rating_upsert(spark, source).inputFiles()


def test_one_table_reads_one_extract(spark, data_root, tmp_path):
    shutil.copytree(f"{data_root}/sf0.001/name_basics.parquet", tmp_path / "name_basics.parquet") \
        if os.path.isdir(f"{data_root}/sf0.001/name_basics.parquet") \
        else shutil.copy(f"{data_root}/sf0.001/name_basics.parquet", tmp_path)
    assert catalog_jobs.clean_person(spark, str(tmp_path)).count() > 0


def test_rating_upsert_twice_changes_nothing(spark, data_root):
    source = f"{data_root}/odd"
    cat = loaded_tables(spark, source)
    updates = spark.read.parquet(f"{source}/rating_updates.parquet")
    base = cat["rating"].withColumn("updated_at", F.lit(None).cast("timestamp"))
    once = upsert.upsert_ratings(base, updates, cat["title"])
    twice = upsert.upsert_ratings(once, updates, cat["title"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    late_first = upsert.upsert_ratings(base, updates.orderBy(F.desc("received_at")), cat["title"])
    assert late_first.exceptAll(once).count() == 0
