"""Frequent sets kept by a stream equal those counted by hand over all documents."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from reelrules.plans.stream_jobs import itemset_kinds
from reelrules.streaming.itemsets import current_itemsets, finished_batches, start_itemset_stream

DOC = "_id long, genres array<string>, directors array<long>, producers array<long>"


def _subsets(baskets, support):
    n = len(baskets)
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    least = max(1, math.ceil(n * support / 1000))
    return {s: (c, c / n) for s, c in counts.items() if c >= least}


def _people(docs, field, names, least_names, drop_empty):
    baskets = [{names[i] for i in d[field] or [] if names.get(i) is not None and (names[i] or not drop_empty)}
               for d in docs]
    baskets = [b for b in baskets if len(b) >= least_names]
    least = max(2, math.ceil(len(baskets) / 1000))
    counts = Counter(name for b in baskets for name in b)
    kept = [{name for name in b if counts[name] >= least} for b in baskets]
    return _subsets([b for b in kept if len(b) > 1], 1)


def _expected(docs, names):
    return {
        "genres": _subsets([{g for g in d["genres"] if g is not None} for d in docs if d["genres"]], 10),
        "directors": _people(docs, "directors", names, 2, False),
        "producers": _people(docs, "producers", names, 1, True),
    }


def _published(spark, out):
    found = {"genres": {}, "directors": {}, "producers": {}}
    for row in current_itemsets(spark, out).collect():
        assert tuple(row["items"]) not in found[row["kind"]]
        found[row["kind"]][tuple(row["items"])] = (row["freq"], row["support"])
    return found


def _docs(rng, ids, people):
    """Made-up documents: a few usual genre sets, and small crews with some unknown and missing ids."""
    usual = [["Drama"], ["Comedy", "Drama"], ["Crime", "Drama", "Thriller"], ["Documentary"], [None], [], None, ["Comedy", None]]
    def crew():
        return rng.choice([None, [], rng.sample(range(people), 2), rng.sample(range(people), 3) + [None], [1, 2, 999_999]])
    return [{"_id": i, "genres": rng.choice(usual), "directors": crew(), "producers": crew()} for i in ids]


def _land(spark, docs, folder):
    spark.createDataFrame(docs, DOC).coalesce(1).write.mode("append").parquet(f"{folder}/title_docs.parquet")


def test_each_batch_publishes_the_sets_of_all_documents_so_far(spark, tmp_path):
    rng, feed, out = random.Random(5), str(tmp_path / "feed"), str(tmp_path / "out")
    names = {i: f"Person {i % 25}" for i in range(30)} | {3: None, 4: "", 5: "None"}
    persons = spark.createDataFrame(list(names.items()), "_id long, primaryName string")
    docs = []
    # The last batch brings a genre set that was never there, and people of the earlier ones.
    for size, extra in ((300, 0), (40, 0), (30, 12)):
        new = _docs(rng, range(len(docs), len(docs) + size), 30)
        new += [{"_id": 10_000 + i, "genres": ["Opera", "Western"], "directors": [7, 8], "producers": [7, 8]} for i in range(extra)]
        docs += new
        _land(spark, new, feed)
        start_itemset_stream(spark, feed, itemset_kinds(persons), out)
        assert _published(spark, out) == _expected(docs, names)
    assert ("Opera", "Western") in _published(spark, out)["genres"]


def test_usual_batches_do_not_mine_the_stored_baskets_again(spark, tmp_path):
    rng, feed, out = random.Random(6), str(tmp_path / "feed"), str(tmp_path / "out")
    kinds = {"genres": itemset_kinds(spark.createDataFrame([], "_id long, primaryName string"))["genres"]}
    docs = []
    for size in (3000, 200, 200):
        new = _docs(rng, range(len(docs), len(docs) + size), 30)
        docs += new
        _land(spark, new, feed)
        start_itemset_stream(spark, feed, kinds, out)
    mined = [spark.read.parquet(f"{folder}/genres/figures").first().mined for folder in finished_batches(spark, out).values()]
    assert mined == [True, False, False]
    assert _published(spark, out)["genres"] == _expected(docs, {})["genres"]
