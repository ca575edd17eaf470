"""The load, purge and nesting on a hand-built catalogue small enough to check by eye."""

import pytest

from reelrules.operators import nesting
from reelrules.operators.catalog import build_tables, purge_adult_titles
from reelrules.operators.cleaning import repair_fused_titles, title_quarantine
from reelrules.session import new_run_dir
from reelrules.sources.raw import RAW_COLUMNS, RawCatalog

N = "\\N"
# A made-up catalogue for the test: four people, four titles, ratings and credits.
NAMES = [("nm0000001", "Ann", "1950", N), ("nm0000002", "Bob", N, N), ("nm0000003", N, N, N),
         ("nm0000004", "NA", "1970", "2020")]
TITLES = [
    ("tt0000001", "movie", "Alpha", "Alpha", "0", "1999", N, "90", "Drama,Comedy"),
    ("tt0000002", "video", "Beta", "Bêta", "0", "1987", N, "41", "Music,Documentary"),
    ("tt0000003", "movie", "Gamma", "Gamma", "1", "2001", N, N, "Adult"),
    ("tt0000004", "tvSeries", '"Delta', '"Delta', "0", "2010", "2012", "30", N),
]
RATINGS = [("tt0000001", "7.5", "100"), ("tt0000003", "5.0", "7"), ("tt0000099", "6.0", "1")]
CREW = [("tt0000001", "nm0000001,nm0000002", "nm0000003"), ("tt0000002", N, N),
        ("tt0000003", "nm0000001", N), ("tt0000004", "nm0000099", "nm0000002")]
PRINCIPALS = [("tt0000001", "nm0000004", "actress"), ("tt0000001", "nm0000004", "actor"),
              ("tt0000001", "nm0000001", "director"), ("tt0000002", "nm0000002", "producer"),
              ("tt0000002", "nm0000001", "composer"), ("tt0000003", "nm0000002", "actor"),
              ("tt0000004", "nm0000004", "writer"), ("tt0000099", "nm0000001", "actor")]


def _text(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


@pytest.fixture(scope="module")
def raw(spark):
    names = [r + ("actor", N) for r in NAMES]
    principals = [(t, str(i), n, c, N, N) for i, (t, n, c) in enumerate(PRINCIPALS)]
    return RawCatalog(
        name_basics=_text(spark, names, RAW_COLUMNS["name_basics"]),
        title_basics=_text(spark, TITLES, RAW_COLUMNS["title_basics"]),
        title_ratings=_text(spark, RATINGS, RAW_COLUMNS["title_ratings"]),
        title_principals=_text(spark, principals, RAW_COLUMNS["title_principals"]),
        title_crew=_text(spark, CREW, RAW_COLUMNS["title_crew"]),
    )


@pytest.fixture(scope="module")
def loaded(spark, raw):
    out = new_run_dir(spark, "fixture")
    before = build_tables(spark, raw, f"{out}/loaded")
    return before, purge_adult_titles(before, f"{out}/purged")


def test_counts_before_and_after_purge(loaded):
    before, after = loaded
    assert before.counts() == {"person": 4, "title": 4, "genre": 28, "rating": 2, "has_genre": 5,
                               "directs": 3, "writes": 3, "produces": 1, "acts_in": 2}
    assert after.counts() == {"person": 4, "title": 3, "genre": 28, "rating": 1, "has_genre": 4,
                              "directs": 2, "writes": 3, "produces": 1, "acts_in": 1}


def test_text_is_kept_exactly(loaded):
    before, _ = loaded
    people = {r.nconst: r.primaryName for r in before["person"].collect()}
    assert people == {1: "Ann", 2: "Bob", 3: None, 4: "NA"}
    titles = {r.tconst: r.primaryTitle for r in before["title"].collect()}
    assert titles[4] == '"Delta'


def test_title_documents(loaded):
    _, after = loaded
    docs = nesting.title_documents(after["title"], after["has_genre"],
                                   {t: after[t] for t in nesting.PEOPLE_FIELDS})
    got = {r["_id"]: (r.genres, r.actors, r.directors, r.producers, r.writers) for r in docs.collect()}
    assert got == {
        1: (["Comedy", "Drama"], [4], [1, 2], [], [3]),
        2: (["Documentary", "Music"], [], [], [2], []),
        4: ([], [], [], [], [2, 4]),
    }


def test_fused_row_is_repaired(spark):
    fused = [("tt0000002", "video", "Beta\tBêta", "0", "1987", N, "41", "Music,Documentary", None),
             ("tt0000004", "tvSeries", '"Delta', '"Delta', "0", "2010", "2012", "30", None)]
    rows = repair_fused_titles(_text(spark, fused, RAW_COLUMNS["title_basics"])).collect()
    by_key = {r.tconst: r for r in rows}
    assert tuple(by_key["tt0000002"])[:9] == TITLES[1]
    assert by_key["tt0000002"].repair == "repaired"
    assert by_key["tt0000004"].repair == "rejected"
    assert by_key["tt0000004"].primaryTitle == '"Delta'


def test_each_injected_violation_is_quarantined_once(spark):
    good = list(TITLES[0])
    cases = {
        "repeated_key": [tuple(good), tuple(good[:2] + ["Other"] + good[3:])],
        "missing_required": [tuple(good[:1] + [N] + good[2:])],
        "bad_type": [tuple(good[:5] + ["abc"] + good[6:])],
        "too_long": [tuple(good[:2] + ["x" * 501] + good[3:])],
    }
    for reason, rows in cases.items():
        q = title_quarantine(_text(spark, rows, RAW_COLUMNS["title_basics"]))
        assert sorted(r.reason for r in q.collect()) == [reason] * len(rows), reason
    boundary = [tuple(good[:2] + ["x" * 500] + good[3:])]
    assert title_quarantine(_text(spark, boundary, RAW_COLUMNS["title_basics"])).count() == 0


def test_rating_bounds(spark):
    from reelrules.operators.cleaning import rating_rows
    rows = [("tt0000001", "0.0", "0"), ("tt0000002", "10.0", "5"), ("tt0000003", "10.1", "5"),
            ("tt0000004", "7.25", "-1"), ("tt0000005", "10.05", "3"), ("tt0000006", "-0.04", "3"),
            ("tt0000007", "10.04", "3"), ("tt0000008", "9.96", "3")]
    got = {r.raw_tconst: (r.averageRating, list(r.reasons))
           for r in rating_rows(_text(spark, rows, ["tconst", "averageRating", "numVotes"]), None).collect()}
    assert got["tt0000001"][1] == [] and got["tt0000002"][1] == []
    assert "out_of_range" in got["tt0000003"][1]
    assert "out_of_range" in got["tt0000004"][1]
    assert "out_of_range" in got["tt0000005"][1]
    assert got["tt0000006"][1] == [] and float(got["tt0000006"][0]) == 0.0
    assert got["tt0000007"][1] == [] and float(got["tt0000007"][0]) == 10.0
    assert got["tt0000008"][1] == [] and float(got["tt0000008"][0]) == 10.0


def test_rejected_ratings_leave_valid_ones_alone(spark, loaded):
    from reelrules.operators.cleaning import rating_rows
    from reelrules.operators.integrity import foreign_key_violations
    rows = [("tt0000001", "7.5", "100"), ("tt0000001", "10.4", "100"), ("tt0000002", "5.0", "1"), ("tt0000002", "5.0", "2"),
            ("tt0000099", "6.0", "1"), ("tt0000099", "6.0", "2"), ("tt0000098", "x", "1")]
    found = rating_rows(_text(spark, rows, ["tconst", "averageRating", "numVotes"]), loaded[0]["title"])
    got = {(r.raw_tconst, r.raw_averageRating, r.raw_numVotes): list(r.reasons) for r in found.collect()}
    assert got == dict(zip(rows, [[], ["out_of_range"], ["repeated_key"], ["repeated_key"], ["repeated_key", "orphan"],
                                  ["repeated_key", "orphan"], ["bad_type", "orphan"]]))
    broken = foreign_key_violations(loaded[0].rows("titles"), found, loaded[0].rows("credits")).where("child_table = 'rating'")
    assert [(r.tconst, r.value) for r in broken.collect()] == [(99, "99")]
