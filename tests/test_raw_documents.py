"""Documents that arrive as JSON text: type rules, quarantine, and one large array in a file."""

import json
import random

from reelrules.operators.raw_documents import COLLECTIONS, check_documents
from reelrules.plans import document_jobs
from reelrules.sources.json_array import json_array_texts

# A made-up title document.
GOOD = {"_id": 1, "primaryTitle": "T", "originalTitle": "T", "titleType": "movie", "isAdult": False, "startYear": None, "endYear": None,
        "runtimeMinutes": 90, "genres": ["Drama"], "actors": [1], "directors": [], "producers": [], "writers": []}


def broken(spark, collection, documents):
    texts = [x if isinstance(x, str) else json.dumps(x) for x in documents]
    rows = check_documents(spark.createDataFrame([(x,) for x in texts], "value string"), COLLECTIONS[collection]).collect()
    found = {r.text: [tuple(x) for x in r.broken] for r in rows}
    return [found[x] for x in texts]


def test_rules_tell_missing_null_and_wrong_types_apart(spark):
    without = {k: v for k, v in GOOD.items() if k not in ("primaryTitle", "genres")}
    cases = [
        (GOOD, []), (GOOD | {"startYear": 1999.0, "_id": 2**40}, []), (without, [("primaryTitle", "required")]),
        (GOOD | {"primaryTitle": None, "genres": None}, [("primaryTitle", "type"), ("genres", "type")]),
        (GOOD | {"primaryTitle": 10.5, "startYear": "1999"}, [("primaryTitle", "type"), ("startYear", "type")]),
        (GOOD | {"runtimeMinutes": 3_000_000_000, "endYear": 0.5}, [("endYear", "type"), ("runtimeMinutes", "type")]),
        (GOOD | {"actors": [7, "7"], "genres": [None], "writers": 7}, [("genres", "item_type"), ("actors", "item_type"), ("writers", "type")]),
        (GOOD | {"primaryTitle": "é" * 500, "titleType": "x" * 51}, [("titleType", "max_length")]),
        (GOOD | {"isAdult": 0, "_id": 2**63}, [("_id", "type"), ("isAdult", "type")]), ("[1]", [("$", "type")]), ("{", [("$", "type")])]
    assert broken(spark, "titles", [x for x, _ in cases]) == [x for _, x in cases]
    rating = {"_id": 1, "averageRating": 10, "numVotes": 0}
    assert broken(spark, "ratings", [rating, rating | {"averageRating": 10.5, "numVotes": -1}, rating | {"averageRating": -0.5, "numVotes": True}]) == [
        [], [("averageRating", "range"), ("numVotes", "range")], [("averageRating", "range"), ("numVotes", "type")]]


def test_valid_documents_are_stored_and_others_kept_as_given(spark, tmp_path):
    for name, rows in {"titles": [GOOD, GOOD | {"_id": 2, "genres": 5}], "persons": [{"_id": 1}, {"_id": 2, "primaryName": None}], "ratings": []}.items():
        (tmp_path / f"{name}.json").write_text("".join(json.dumps(x) + "\n" for x in rows))
    found = document_jobs.load_raw_documents(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("persons", 2, "primaryName", "type"), ("titles", 2, "genres", "type")]
    again = document_jobs.load_raw_documents(spark, str(tmp_path))
    assert set(found.inputFiles()) == set(again.inputFiles())
    folder = found.inputFiles()[0].split("/quarantine")[0]
    assert [r.asDict() for r in spark.read.parquet(f"{folder}/titles").collect()] == [GOOD]
    assert {json.loads(r.text)["_id"] for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {2}
    # The text of valid documents is not written a second time.
    assert spark.read.parquet(f"{folder}/checked/titles").where("text is not null").count() == 1


def test_one_json_array_is_read_by_several_tasks(spark, tmp_path):
    rng = random.Random(1)
    pieces = ['"', "\\", "}", "{", "[", "],", "\n", "é", " ", "a", ' "}, {"', "\\\\", "漢"]
    rows = [GOOD | {"_id": i, "primaryTitle": "".join(rng.choices(pieces, k=rng.randint(0, 30))), "actors": [1, None][:i % 3]} for i in range(400)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
        for number, layout in enumerate(({"indent": 2}, {"separators": (",", ":")}, {"indent": 2, "ensure_ascii": False, "sort_keys": True})):
            path = tmp_path / f"{number}.json"
            path.write_text(json.dumps(rows, **layout))
            assert spark.read.text(str(path), lineSep="}").rdd.getNumPartitions() > 10
            found = document_jobs.import_title_documents_json(spark, str(path))
            assert sorted((r.asDict() for r in found.collect()), key=lambda r: r["_id"]) == rows
        nested = [{"a": {"b": [{"c": "}"}, {}]}, "i": i} for i in range(300)]
        (tmp_path / "nested.json").write_text(json.dumps(nested))
        assert sorted((json.loads(r.value) for r in json_array_texts(spark, str(tmp_path / "nested.json")).collect()), key=lambda r: r["i"]) == nested
        (tmp_path / "none.json").write_text(" [ ]\n")
        assert document_jobs.import_title_documents_json(spark, str(tmp_path / "none.json")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
