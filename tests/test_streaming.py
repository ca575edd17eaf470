"""Streams end in the same tables as their batch jobs, across stops and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrules.operators import upsert
from reelrules.operators.cleaning import clean_title, title_quarantine
from reelrules.streaming import credits, daily_counts, ratings, titles


def _land(df, folder, name, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` so that a stream sees them one by one."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}.parquet/part{i:02d}")
    return sorted(os.listdir(f"{folder}/{name}.parquet"))


def _stage(spark, src, folder, name, parts, order):
    df = spark.read.parquet(f"{src}/{name}.parquet")
    staging = f"{folder}/staging"
    _land(df, staging, name, parts, order)
    return staging


def _move(staging, folder, name, upto, prefix=""):
    """Deliver the first ``upto`` staged parts into the stream's folder (once each, unless
    ``prefix`` names a re-delivery of the same rows under new file names)."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for part in sorted(os.listdir(f"{staging}/{name}.parquet"))[:upto]:
        src = f"{staging}/{name}.parquet/{part}"
        for f in os.listdir(src):
            target = f"{folder}/{name}.parquet/{prefix}{part}-{f}"
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(f"{src}/{f}", target)


def test_rating_stream_restarts_to_batch_result(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    staging = _stage(spark, src, str(tmp_path), "rating_updates", 4, ["received_at"])
    titles_df = clean_title(spark.read.parquet(f"{src}/title_basics.parquet"))
    base = spark.createDataFrame([(1, None, None, None)], "tconst int, averageRating decimal(3,1), numVotes int, updated_at timestamp").where("false")
    out = str(tmp_path / "out")
    _move(staging, feed, "rating_updates", 2)
    ratings.start_rating_stream(spark, feed, base, titles_df, out, max_files_per_trigger=1)
    _move(staging, feed, "rating_updates", 4)
    ratings.start_rating_stream(spark, feed, base, titles_df, out, max_files_per_trigger=1)
    # A re-delivered file: the same rows arrive again later, after a restart.
    _move(staging, feed, "rating_updates", 1, prefix="again-")
    ratings.start_rating_stream(spark, feed, base, titles_df, out, max_files_per_trigger=1)
    got = ratings.current_ratings(spark, base, out)
    want = upsert.upsert_ratings(base, spark.read.parquet(f"{src}/rating_updates.parquet"), titles_df)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_title_stream_withdraws_conflicting_keys(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    staging = _stage(spark, src, str(tmp_path), "title_basics", 3, ["tconst", "primaryTitle"])
    out = str(tmp_path / "out")
    _move(staging, feed, "title_basics", 1)
    titles.start_title_stream(spark, feed, out, max_files_per_trigger=1)
    _move(staging, feed, "title_basics", 3)
    titles.start_title_stream(spark, feed, out, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{src}/title_basics.parquet")
    got, want = titles.current_titles(spark, out), clean_title(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    gq, wq = titles.current_quarantine(spark, out), title_quarantine(raw)
    assert gq.exceptAll(wq).count() == 0 and wq.exceptAll(gq).count() == 0


def test_credit_stream_matches_batch_tables(spark, data_root, tmp_path):
    from reelrules.operators.cleaning import clean_person, credit_candidates, keep_known
    src = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    staging = _stage(spark, src, str(tmp_path), "title_principals", 3, ["tconst", "ordering"])
    raw = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in
           ("title_crew", "title_principals", "name_basics", "title_basics")}
    t, p = clean_title(raw["title_basics"]), clean_person(raw["name_basics"])
    out = str(tmp_path / "out")
    _move(staging, feed, "title_principals", 2)
    credits.start_credit_stream(spark, feed, raw["title_crew"], t, p, out, max_files_per_trigger=1)
    _move(staging, feed, "title_principals", 3)
    credits.start_credit_stream(spark, feed, raw["title_crew"], t, p, out, max_files_per_trigger=1)
    got = credits.current_credits(spark, out)
    want = None
    for table in ("directs", "writes", "produces", "acts_in"):
        part = keep_known(credit_candidates(raw["title_crew"], raw["title_principals"], table), t, p)
        part = part.select(F.lit(table).alias("credit_table"), "tconst", "nconst")
        want = part if want is None else want.unionByName(part)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_count_stream_counts_late_rows(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    staging = _stage(spark, src, str(tmp_path), "rating_updates", 3, ["received_at"])
    out = str(tmp_path / "out")
    _move(staging, feed, "rating_updates", 3)
    daily_counts.start_daily_count_stream(spark, feed, out, max_files_per_trigger=1)
    got = daily_counts.current_daily_counts(spark, out)
    want = upsert.daily_update_counts(spark.read.parquet(f"{src}/rating_updates.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
