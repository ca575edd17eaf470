"""Round trips through tab-separated text, document collections and the resumable load."""

import json

from pyspark.sql import functions as F

from reelrules.operators.nesting import TITLE_DOC_COLUMNS, document_json
from reelrules.sources.documents import DocumentCollection, resumable_load
from reelrules.sources.tsv import read_tsv, write_tsv

# Made-up values for the test: quotes, spaces, backslashes, comment marks, empty text,
# missing-value spellings, Unicode in both normal forms, and a NUL character.
ODD_VALUES = ['"Delta', " lead", "trail ", "", "\\N", "NA", "a\\b", "é", "é", "#c", "\u0000z", "None"]


def test_tsv_round_trip_is_exact(spark, tmp_path):
    rows = [(v, str(i)) for i, v in enumerate(ODD_VALUES)] + [(v, "dup") for v in ODD_VALUES[:3]]
    bad = [("x\ty", "tab"), ("x\ny", "lf"), ("x\rz", "cr"), (None, "null")]
    df = spark.createDataFrame(rows + bad, "a string, b string")
    rejected = write_tsv(df, str(tmp_path / "t"))
    assert sorted(r.b for r in rejected.collect()) == ["cr", "lf", "null", "tab"]
    back = read_tsv(spark, str(tmp_path / "t"))
    assert back.columns == ["a", "b"]
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_tsv_round_trip_of_raw_titles(spark, data_root, tmp_path):
    titles = spark.read.parquet(f"{data_root}/odd/title_basics.parquet")
    write_tsv(titles, str(tmp_path / "titles"))
    back = read_tsv(spark, str(tmp_path / "titles"))
    cond = " AND ".join(f"`{c}` IS NOT NULL AND NOT `{c}` RLIKE '[\\t\\n\\r]'" for c in titles.columns)
    expected = titles.where(cond)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_json_export_keeps_nulls_and_parses_back(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/title_docs.parquet").select(TITLE_DOC_COLUMNS)
    rows = {r["_id"]: r for r in docs.collect()}
    for r in document_json(docs).collect():
        parsed = json.loads(r.json)
        assert sorted(parsed) == sorted(TITLE_DOC_COLUMNS)
        assert parsed == rows[r["_id"]].asDict()


def test_collection_replace_does_not_duplicate(spark, tmp_path):
    docs = spark.range(10).withColumnRenamed("id", "_id")
    col = DocumentCollection(spark, str(tmp_path / "c"))
    col.replace(docs)
    col.replace(docs)
    assert col.count() == 10
    assert DocumentCollection(spark, str(tmp_path / "never")).count() == 0


def test_resumable_load_restarts_without_loss_or_copies(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("_id"), (F.col("id") * 2).alias("v"))
    coll, progress = str(tmp_path / "coll"), str(tmp_path / "progress")
    assert resumable_load(docs, coll, progress, chunks=8, chunks_per_step=2, stop_after=1) == 1
    # Simulate a stop halfway through a chunk: a stray partial file in an unfinished chunk.
    docs.where("_id < 3").withColumn("chunk", F.lit(7)).write.mode("append").partitionBy("chunk").parquet(coll)
    assert resumable_load(docs, coll, progress, chunks=8, chunks_per_step=2, stop_after=2) == 2
    assert resumable_load(docs, coll, progress, chunks=8, chunks_per_step=2) == 1
    assert resumable_load(docs, coll, progress, chunks=8, chunks_per_step=2) == 0
    stored = spark.read.parquet(coll)
    assert stored.groupBy("_id").count().where("count > 1").count() == 0
    assert sorted(r["_id"] for r in stored.collect()) == list(range(500))


def test_raw_tab_separated_extract_reads_exactly(spark, tmp_path):
    # Made-up raw extract lines: empty name, the text NA, a leading quote, \N years, a CRLF
    # line end and a line missing its last field.
    text = ("nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles\n"
            "nm0000001\t\t1950\t\\N\tactor\t\\N\n"
            "nm0000002\tNA\t\\N\t\\N\tactor\t\\N\r\n"
            "nm0000003\t\"Quote\t\\N\t\\N\tactor\t\\N\n"
            "nm0000004\tShort line\t\\N\t\\N\tactor\n")
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "name_basics.tsv").write_text(text, encoding="utf-8")
    from reelrules.sources.raw import read_raw_table
    rows = sorted(map(tuple, read_raw_table(spark, str(folder), "name_basics").collect()))
    assert rows == [("nm0000001", "", "1950", "\\N", "actor", "\\N"),
                    ("nm0000002", "NA", "\\N", "\\N", "actor", "\\N"),
                    ("nm0000003", '"Quote', "\\N", "\\N", "actor", "\\N"),
                    ("nm0000004", "Short line", "\\N", "\\N", "actor", None)]


def test_resumable_load_of_nothing(spark, tmp_path):
    docs = spark.range(0).select(F.col("id").alias("_id"))
    coll, progress = str(tmp_path / "coll"), str(tmp_path / "progress")
    assert resumable_load(docs, coll, progress, chunks=4, chunks_per_step=2) == 2
    assert resumable_load(docs, coll, progress, chunks=4, chunks_per_step=2) == 0


def test_catalogue_loads_from_tab_separated_extracts(spark, tmp_path):
    """Extracts made up for the test: a fused title, and people and titles with a field too many or too few."""
    from reelrules.plans.common import loaded_tables
    files = {
        "name_basics": ["nconst primaryName birthYear deathYear primaryProfession knownForTitles",
                        'nm0000001 "Ann 1950 \\N actor \\N', "nm0000002  \\N \\N actor \\N", "nm0000003 Cid \\N \\N actor",
                        "nm0000001 Ann 1950"],
        "title_basics": ["tconst titleType primaryTitle originalTitle isAdult startYear endYear runtimeMinutes genres",
                         'tt0000001 movie "A A 0 1999 \\N 90 Drama', "tt0000002 movie B B 0 1999 \\N 90 Drama extra",
                         "tt0000003 movie C C 0 1999 \\N 90 News"],
        "title_ratings": ["tconst averageRating numVotes", "tt0000001 7.5 10", "tt0000003 7.5"],
        "title_principals": ["tconst ordering nconst category job characters", "tt0000001 1 nm0000002 actor \\N \\N"],
        "title_crew": ["tconst directors writers", "tt0000001 nm0000002 \\N", "tt0000003 nm0000002"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.tsv").write_text("".join(x.replace(" ", "\t") + "\n" for x in lines))
    cat = loaded_tables(spark, str(tmp_path))
    assert cat.counts() == {"person": 1, "title": 2, "genre": 28, "rating": 1, "has_genre": 2,
                            "directs": 1, "writes": 0, "produces": 0, "acts_in": 1}
    assert cat["person"].first().primaryName == "" and cat["title"].where("tconst = 1").first().primaryTitle == '"A'


def test_catalogue_files_are_small(spark, data_root):
    from reelrules.plans.common import purged_tables
    cat = purged_tables(spark, f"{data_root}/sf0.001")
    files = [file for table in ("person", "title", "rating", "writes") for file in cat[table].inputFiles()]
    assert files and all(file.endswith(".zstd.parquet") for file in files)
