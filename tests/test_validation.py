"""Document rules report each injected violation once; boundary values pass."""

from reelrules.operators.validation import split_valid, validate_person_documents, validate_title_documents

TITLE_SCHEMA = ("_id bigint, primaryTitle string, originalTitle string, titleType string, isAdult boolean, "
                "startYear int, endYear int, runtimeMinutes int, genres array<string>, actors array<bigint>, "
                "directors array<bigint>, producers array<bigint>, writers array<bigint>")


# Made-up title documents for the test, each breaking at most one rule.
def _doc(i, **kw):
    base = dict(_id=i, primaryTitle="T", originalTitle="T", titleType="movie", isAdult=False, startYear=None,
                endYear=None, runtimeMinutes=None, genres=["Drama"], actors=[1], directors=[], producers=[], writers=[])
    base.update(kw)
    return tuple(base.values())


def test_title_rules(spark):
    docs = spark.createDataFrame([
        _doc(1), _doc(2, primaryTitle="x" * 500), _doc(3, primaryTitle="x" * 501), _doc(4, originalTitle=None),
        _doc(5, actors=[1, None]), _doc(6, titleType=None), _doc(7, genres=None), _doc(8, isAdult=None),
    ], TITLE_SCHEMA)
    got = sorted(map(tuple, validate_title_documents(docs).collect()))
    assert got == [(3, "primaryTitle", "max_length"), (4, "originalTitle", "not_null"),
                   (5, "actors", "null_element"), (6, "titleType", "required"),
                   (7, "genres", "not_null"), (8, "isAdult", "required")]
    valid, invalid = split_valid(docs, validate_title_documents(docs))
    assert sorted(r["_id"] for r in valid.collect()) == [1, 2]
    assert valid.count() + invalid.count() == docs.count()


def test_person_rules(spark):
    docs = spark.createDataFrame([(1, "Ann", None, None), (2, None, None, None), (3, "", 1, 2),
                                  (4, "None", None, None), (5, "y" * 256, None, None)],
                                 "_id bigint, primaryName string, birthYear int, deathYear int")
    got = sorted(map(tuple, validate_person_documents(docs).collect()))
    assert got == [(2, "primaryName", "not_null"), (5, "primaryName", "max_length")]


def test_invalid_document_fails_the_write_and_leaves_nothing(spark, tmp_path):
    import pytest
    from reelrules.plans.document_jobs import DocumentError, _person_invalid, _store

    (tmp_path / "name_basics.tsv").write_text("nconst\tprimaryName\n")
    source = str(tmp_path)
    docs = spark.createDataFrame([(1, "Ann", None, None), (2, None, None, None), (3, "y" * 256, None, None)],
                                 "_id bigint, primaryName string, birthYear int, deathYear int")
    with pytest.raises(DocumentError, match="1 documents break a rule"):
        _store(spark, source, docs, _person_invalid(docs), "persons", docs)
    ok = docs.where("_id < 3")
    with pytest.raises(DocumentError, match="2 documents written, 3 rows read"):
        _store(spark, source, ok, _person_invalid(ok), "persons", docs)
    stored = _store(spark, source, ok, _person_invalid(ok), "persons", ok)
    assert sorted(r["_id"] for r in stored.collect()) == [1, 2]
