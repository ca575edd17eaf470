"""Degrees of separation against a plain search over the same credits."""

from collections import defaultdict

from reelrules.operators.separation import degrees_from
from reelrules.plans import people_jobs
from reelrules.plans.common import purged_tables
from reelrules.session import new_run_dir


def search(credits, start):
    """Breadth-first search: person -> (degree, lowest neighbour one step nearer)."""
    cast, linked = defaultdict(set), defaultdict(set)
    for title, person in credits:
        cast[title].add(person)
    for people in cast.values():
        for person in people:
            linked[person] |= people - {person}
    found = {start: 0} if start in linked else {}
    level = list(found)
    while level:
        level = sorted({y for x in level for y in linked[x]} - set(found))
        found |= {x: 1 + min(found[y] for y in linked[x] if y in found) for x in level}
    return {x: (d, min((y for y in linked[x] if found[y] == d - 1), default=None)) for x, d in found.items()}


def as_dict(frame):
    rows = frame.collect()
    assert len({r.nconst for r in rows}) == len(rows)
    return {r.nconst: (r.degree, r.via) for r in rows}


def test_small_graphs(spark):
    """A long chain, two ways to one person, a group apart, and somebody who worked alone."""
    credits = [(1, 5), (1, 4), (1, 3), (2, 4), (2, 9), (3, 3), (3, 9), (4, 9), (4, 10), (5, 10), (5, 11),
               (6, 20), (6, 21), (7, 30)]
    table = spark.createDataFrame(credits, "tconst int, nconst int")
    for start in (5, 11, 20, 30, 99):
        assert as_dict(degrees_from(table, start, new_run_dir(spark, "levels"))) == search(credits, start)


def test_catalogue(spark, data_root):
    source = f"{data_root}/odd"
    credits = [tuple(r) for r in people_jobs.people_on_titles(purged_tables(spark, source)).select("tconst", "nconst").collect()]
    titles = defaultdict(int)
    for _, person in credits:
        titles[person] += 1
    start = min(titles, key=lambda x: (-titles[x], x))
    found = people_jobs.degrees_of_separation(spark, source)
    assert found.columns == ["nconst", "degree", "via"]
    assert as_dict(found) == search(credits, start)
