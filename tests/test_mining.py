"""Itemsets and rules against the hand-checked fixture and against brute force."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from reelrules.operators import baskets as bk
from reelrules.operators.mining import association_rules, frequent_itemsets, top_rules
from reelrules.plans import mining_jobs

# Made-up people and credits for the test; 5 is a namesake of 1 and 6 has no name.
PEOPLE = {1: "Ann", 2: "Bob", 3: "Cy", 4: "Dee", 5: "Ann", 6: None}
CREDITS = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [1, 5], 5: [4], 6: [4], 7: [2, 4], 8: [3, 6], 9: [1, 6]}


def _pairs(spark, null_name=None):
    rows = [(t, PEOPLE[p] if PEOPLE[p] is not None else null_name) for t, ps in CREDITS.items() for p in ps]
    return spark.createDataFrame(rows, "basket int, name string")


def _mine(baskets, min_support, min_confidence):
    n = baskets.count()
    sets = frequent_itemsets(baskets, min_support, n=n)
    return n, sets, association_rules(sets, n, min_confidence)


def test_fixture_itemsets_and_rules(spark):
    baskets = bk.baskets_from_pairs(_pairs(spark), "basket", "name")
    pruned = bk.prune_once(baskets, "basket", 2)
    n, sets, rules = _mine(pruned, 0.001, 0.3)
    assert n == 4
    got = {tuple(r["items"]): r.freq for r in sets.collect()}
    assert got == {("Ann",): 3, ("Bob",): 4, ("Cy",): 2, ("Dee",): 1, ("Ann", "Bob"): 3,
                   ("Ann", "Cy"): 2, ("Bob", "Cy"): 2, ("Bob", "Dee"): 1, ("Ann", "Bob", "Cy"): 2}
    got_rules = {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift)
                 for r in rules.collect()}
    assert len(got_rules) == 13
    assert got_rules[(("Ann",), ("Bob",))] == (0.75, 1.0, 1.0)
    assert got_rules[(("Ann",), ("Bob", "Cy"))] == pytest.approx((0.5, 2 / 3, 4 / 3))
    assert got_rules[(("Bob", "Cy"), ("Ann",))] == pytest.approx((0.5, 1.0, 4 / 3))
    assert got_rules[(("Dee",), ("Bob",))] == (0.25, 1.0, 1.0)
    assert (("Bob",), ("Dee",)) not in got_rules


def test_solo_credits_dropped_before_counting(spark):
    baskets = bk.baskets_from_pairs(_pairs(spark), "basket", "name")
    baskets = baskets.where("size(items) >= 2")
    n, sets, rules = _mine(bk.prune_once(baskets, "basket", 2), 0.001, 0.3)
    assert (n, sets.count(), rules.count()) == (3, 7, 12)


def test_lost_names_as_none(spark):
    baskets = bk.baskets_from_pairs(_pairs(spark, "None"), "basket", "name")
    n, sets, rules = _mine(bk.prune_once(baskets, "basket", 2), 0.001, 0.3)
    assert (n, sets.count(), rules.count()) == (6, 12, 16)


def test_support_boundary_is_exact(spark):
    rows = [(i, ["a", "b"] if i < 7 else ["b"]) for i in range(100)]
    baskets = spark.createDataFrame(rows, "basket int, items array<string>")
    got = {tuple(r["items"]): r.freq for r in frequent_itemsets(baskets, 0.07).collect()}
    assert got == {("a",): 7, ("b",): 100, ("a", "b"): 7}


def test_no_baskets_no_rows(spark):
    empty = spark.createDataFrame([], "basket int, items array<string>")
    sets = frequent_itemsets(empty, 0.01)
    assert sets.count() == 0
    assert association_rules(sets, 0, 0.5).count() == 0


def _brute_force(baskets, min_support, min_confidence):
    n = len(baskets)
    threshold = max(1, math.ceil(Fraction(str(min_support)) * n))
    counts = Counter()
    for items in baskets:
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), k))
    frequent = {s: c for s, c in counts.items() if c >= threshold}
    rules = {}
    for s, c in frequent.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in a)
                if Fraction(c, frequent[a]) >= Fraction(str(min_confidence)):
                    rules[(a, cons)] = (c / n, c / frequent[a], (c * n) / (frequent[a] * frequent[cons]))
    return frequent, rules


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    vocab = [f"g{i}" for i in range(7)] + ["É", "é", ""]  # odd names: accents, empty text
    data = [sorted(set(rng.sample(vocab, rng.randint(1, 5)))) for _ in range(60)]
    baskets = spark.createDataFrame([(i, b) for i, b in enumerate(data)], "basket int, items array<string>")
    want_sets, want_rules = _brute_force(data, 0.05, 0.4)
    n, sets, rules = _mine(baskets, 0.05, 0.4)
    assert {tuple(r["items"]): r.freq for r in sets.collect()} == want_sets
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift)
           for r in rules.collect()}
    assert got.keys() == want_rules.keys()
    for key, metrics in want_rules.items():
        assert got[key] == pytest.approx(metrics, rel=1e-12)


def test_top_rules_total_order(spark):
    rows = [(["b"], ["a"], 0.1, 0.9, 2.0), (["a"], ["b"], 0.1, 0.9, 2.0), (["a", "c"], ["b"], 0.1, 0.9, 2.0),
            (["c"], ["d"], 0.2, 0.5, 1.0)]
    rules = spark.createDataFrame(rows, "antecedents array<string>, consequents array<string>, "
                                        "support double, confidence double, lift double")
    got = [(r["rank"], r.antecedents) for r in top_rules(rules, 3).collect()]
    assert got == [(1, ["a"]), (2, ["a", "c"]), (3, ["b"])]


def _fixpoint_brute(baskets, min_count):
    current = {k: set(v) for k, v in baskets.items()}
    while True:
        counts = Counter(x for v in current.values() for x in v)
        keep = {x for x, c in counts.items() if c >= min_count}
        nxt = {k: v & keep for k, v in current.items() if len(v & keep) >= 2}
        if nxt == current:
            return current
        current = nxt


def test_fixpoint_pruning_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    data = {i: set(rng.sample("abcdefghij", rng.randint(1, 4))) for i in range(80)}
    baskets = spark.createDataFrame([(k, sorted(v)) for k, v in data.items()], "basket int, items array<string>")
    pruned, history = bk.prune_to_fixpoint(baskets, "basket", 12, str(tmp_path))
    got = {r.basket: set(r["items"]) for r in pruned.collect()}
    assert got == _fixpoint_brute(data, 12)
    assert history and history[-1][1] == len(got)


def test_document_genre_rules_equal_relational_rules(spark, data_root):
    from reelrules.plans import document_jobs, mining_jobs
    source = f"{data_root}/odd"
    docs = document_jobs.title_document_set(spark, source)
    from_docs = mining_jobs.mine(spark, mining_jobs.document_genre_baskets(docs), "law", 0.01, 0.5).rules
    relational = mining_jobs.genre_rules_relational(spark, source)
    assert from_docs.count() > 0
    assert from_docs.exceptAll(relational).count() == 0 and relational.exceptAll(from_docs).count() == 0


def test_a_very_large_itemset_gives_its_rules(spark):
    """One set of 21 items, its subsets of 20 and the single items: the rules with one item on the right."""
    items = [f"i{n:02d}" for n in range(21)]
    sets = [items] + [[x for x in items if x != y] for y in items] + [[x] for x in items]
    table = spark.createDataFrame([(x, 5, 0.5) for x in sets], "items array<string>, freq long, support double")
    rules = association_rules(table, 10, 0.5).collect()
    assert {r.consequents[0] for r in rules if len(r.antecedents) == 20} == set(items)


def test_stored_documents_give_the_catalogue_rules(spark, data_root):
    source = f"{data_root}/odd"
    people = (4, 0.001, 0.3)
    found = mining_jobs.mine_document_store(spark, source, directors=people, producers=people).collect()

    def rules(rows):
        return {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift) for r in rows}

    assert rules(r for r in found if r.kind == "genres") == rules(mining_jobs.genre_rules_relational(spark, source).collect())
    assert {r.kind for r in found} == {"genres", "directors", "producers"}
