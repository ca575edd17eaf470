"""Search, collocations and likelihood against plain Python versions that look at everything."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelrules.llm import collocations, likelihood, search

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_documents(texts, items, top):
    terms = {i: Counter(TERM.findall(lower(t))) for i, t in texts}
    lengths = {i: sum(x.values()) for i, x in terms.items() if x}
    n, total = len(lengths), sum(lengths.values())
    df = Counter(t for x in terms.values() for t in x)
    out = set()
    for item, text in items:
        scores = Counter()
        for term in TERM.findall(lower(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i in lengths:
                if tf := terms[i][term]:
                    scores[i] += weight * (1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * lengths[i] * n // total)))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


def test_search_equals_scoring_everything(spark, docs, texts, monkeypatch):
    items = [(i, texts[i][1]) for i in (0, 3, 9, 31, 50)] + [(7, "one TWO words, words"), (8, None), (9, "..."), (10, "unheard"), (11, "go")]
    queries = spark.createDataFrame([(i, t, 5, 6) for i, t in items], "item_id long, text string, doc_id int, score int")
    monkeypatch.setattr(search, "BUCKET", 2)
    for top, block in ((3, 50_000), (20, 4)):
        monkeypatch.setattr(search, "BLOCK", block)
        found = [tuple(r) for r in search.search(docs, queries, top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == best_documents(texts, items, top)


def strongest(texts, least, share, top):
    f, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower(text)):
            found = re.findall("[^\\x20\\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                f[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, counts in f.items():
        rows = []
        for phrase, a in counts.items():
            if len(phrase) == 1 or a < least:
                continue
            score, _, l, r = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                 for k in range(1, len(phrase)))
            if not any(len(x) == 3 > len(phrase) and phrase in (x[:2], x[1:]) and n >= least and 100 * n >= share * a for x, n in counts.items()):
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


def test_collocations_equal_counting_everything(spark, texts):
    rng, tongues = random.Random(5), ["en", None, "de"]
    few = [" ".join(rng.choices(["The", "cat", "sat.", "on", "a", "mat", "mat,", "in", "\tRome", "É\n"], k=80)) for _ in range(40)]
    rows = [(tongues[i % 3], t) for i, t in enumerate([*few, *(t for _, t in texts)])]
    docs = spark.createDataFrame([(i, a, b, "x", 1) for i, (a, b) in enumerate(rows)], "n long, lang string, text string, phrase string, size int").repartition(7)
    for least, top in ((10, 2000), (3, 50)):
        found = [tuple(r) for r in collocations.collocations(docs, least=least, top=top).collect()]
        assert len(found) > 40
        assert len(found) == len(set(found)) and set(found) == strongest([(a or "und", b) for a, b in rows], least, 50, top)


def expected_likelihood(texts):
    train = [lower(t) for i, t in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    words = Counter(w for t in train for w in [*SPACED.findall(t), None])
    total, unit = sum(words.values()), sum(words.values()) + len(words) + 1
    after = defaultdict(Counter)
    for i, text in texts:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            data = b"\xff" * 3 + (text or "").encode() + b"\xff"
            for at in range(3, len(data)):
                for order in range(4):
                    after[data[at - order:at]][data[at]] += 1

    def symbol(context, byte):
        done, out = set(), 0.0
        for start in range(4):
            left = {x: n for x, n in after[context[start:]].items() if x not in done}
            if byte in left:
                return out + math.log10(left[byte] / (sum(left.values()) + len(left)))
            if left:
                out += math.log10(len(left) / (sum(left.values()) + len(left)))
            done |= set(left)
        return out - math.log10(256 - len(done))

    out = {}
    for i, text in texts:
        found = [*SPACED.findall(lower(text)), None]
        data = b"\xff" * 3 + (text or "").encode() + b"\xff"
        out[i] = (zlib.crc32(str(i).encode()) % 7 == 2, len(found), sum(w in words for w in found), total,
                  pytest.approx(sum(math.log10((words[w] + 1) / unit) for w in found)),
                  pytest.approx(sum(symbol(data[at - 3:at], data[at]) for at in range(3, len(data)))))
    return out


@pytest.mark.parametrize("head", [1_000_000, 40])
def test_likelihood_equals_plain_prediction(docs, texts, monkeypatch, head):
    monkeypatch.setattr(likelihood, "HEAD", head)
    expected = expected_likelihood(texts)
    found = {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in likelihood.text_likelihood(docs).collect()}
    assert found == expected


def test_rows_without_id_repeated_rows_and_empty_tables(spark, empty):
    rows = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word"), (None, None)], "doc_id long, text string")
    scores = {(r.doc_id, r.n_tokens) for r in likelihood.text_likelihood(rows).collect()}
    assert scores == {(None, 3), (1, 3), (None, 1)}
    queries = spark.createDataFrame([("q", "word"), ("q", "word")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in search.search(rows, queries).orderBy("rank").collect()] == [(1, 1), (1, 1), (2, 1), (2, 1), (3, None), (3, None)]
    assert search.search(empty, queries).count() == search.search(rows, queries.limit(0)).count() == 0
    assert likelihood.text_likelihood(empty).count() == 0
    assert collocations.collocations(empty, lang="tag").count() == 0
