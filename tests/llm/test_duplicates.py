import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from reelrules.llm import minhash, passages, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_suffixes_sort_and_group_like_strings():
    rng = np.random.RandomState(0)
    for letters in (1, 2, 200):
        data = rng.randint(0, letters, 2000).astype(np.uint8)
        data[100:400] = data[900:1200]
        at = rng.permutation(1950)
        order, group = suffixes.equal_suffixes(data, at, 50)
        found = [data[i:i + 50].tobytes() for i in at[order]]
        assert found == sorted(found)
        assert [a == b for a, b in zip(found, found[1:])] == [a == b for a, b in zip(group, group[1:])]


def covered(units, length, first, i):
    gone = [False] * len(units)
    for j in range(len(units) - length + 1):
        if first.setdefault(tuple(units[j:j + length]), i) < i:
            gone[j:j + length] = [True] * length
    return gone


def test_repeated_strings_go(docs, texts):
    first, expected = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        gone = covered(data, 50, first, i)
        spans = sum(b and not a for a, b in zip([False, *gone], gone))
        expected[i] = (len(data), sum(gone), spans, bytes(x for x, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_strings(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in found.values()) > 1000


def test_repeated_passages_go(docs, texts):
    first, expected = {}, {}
    for i, text in texts:
        words = WORD.findall(text or "")
        gone = covered(words, 13, first, i)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_passages(docs).collect()}
    assert found == expected
    kept = {r.doc_id: r for r in passages.remove_passages(docs, carry=("tag", "rest"), layout=True).collect()}
    assert all(kept[i].kept_text == (t or "") for i, t in texts if not expected[i][1])
    assert kept[3].tag == "t" and kept[3].rest == 7


def test_near_duplicates_equal_all_pairs(docs, texts):
    for size, percent in ((3, 85), (5, 80)):
        sets = {}
        for i, text in texts:
            words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
            sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        parent = {i: i for i in sets}
        for _ in sets:  # the smallest id spreads along the links
            for a, b in combinations(sets, 2):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
            if _ > 4:
                break
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, size=size, percent=percent).collect()}
        assert found == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}
        assert sum(not x[2] for x in found.values()) > 10


def test_rows_without_id_and_repeated_rows(spark):
    text = "some words that are repeated here often enough to make a window of more than fifty bytes"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], "doc_id long, text string")
    words = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_passages(docs).collect())
    assert words == [(0, 0), (0, 17), (1, 0), (1, 0)]
    assert suffixes.remove_strings(docs).count() == minhash.near_duplicates(docs).count() == 4


def test_empty_tables(empty):
    for job in (suffixes.remove_strings, passages.remove_passages, minhash.near_duplicates):
        assert job(empty).count() == 0


def test_a_shared_phrase_between_different_texts_cuts_nothing(spark):
    """Many documents hold one phrase, shorter than a window, and nothing else in common."""
    def texts(part):
        before, after = (F.sha2(F.concat(F.lit(x), "id"), 256) for x in "ab")
        spaced = [F.regexp_replace(F.substring(x, 1, 48), "(....)", "$1 ") for x in (before, after)]
        return F.concat(spaced[0], F.lit(part), spaced[1])

    docs = spark.range(120_000, numPartitions=4)
    words = docs.select(F.col("id").alias("doc_id"), texts("of all I am in it as we go ").alias("text"))
    assert passages.remove_passages(words).where("n_removed > 0").count() == 0
    assert suffixes.remove_strings(words).where("n_removed > 0").count() == 0
