"""Models learn from invented texts and are tested on texts that they haven't seen."""
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from reelrules.llm import fingerprint, language, quality, templates, toxicity


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng, speech = random.Random(2), {"aa": ["the", "ing", "th", "er"], "bb": ["ei", "sch", "ung", "ge"], "cc": ["eau", "ou", "que", "lle"]}
    samples = {k: prose(rng, v, 800) for k, v in speech.items()}
    rows = [(k, prose(rng, v, 30)) for k, v in speech.items() for _ in range(20)] + [("und", None), ("und", "12 !?")]
    found = language.identify(spark.createDataFrame(rows, "doc_id string, text string"), samples).collect()
    assert all(r.lang_pred == r.doc_id and 0 <= r.score <= 1 for r in found) and len(found) == 62


def test_samples_are_not_only_openings(spark):
    rows = [(i, "xx", "a" * 500 + "b" * 500) for i in range(20)] + [(20, "yy", "short"), (21, "zz", None)]
    found = language.sample_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string"), "lang", 20, 2000)
    assert {"a", "b"} <= set(found["xx"]) and len(found["xx"]) == 2000 and found["yy"].strip() == "short" and not found["zz"].strip()


def test_tiny_samples_and_rare_scripts(spark):
    rng, speech = random.Random(2), {"aa": ["the", "ing", "th", "er"], "bb": ["ei", "sch", "ung", "ge"]}
    samples = {k: prose(rng, v, 800) for k, v in speech.items()}
    # Two made-up languages in scripts whose letters are all rare.
    for name, start in (("xx", 0x4E00), ("yy", 0xAC00)):
        speech[name] = [chr(start + i) for i in range(900)]
        samples[name] = prose(rng, speech[name], 400)
    rows = [(k, prose(rng, v, 30)) for k, v in speech.items() for _ in range(10)]
    for more in ({}, {"empty": ""}, {"word": "hello"}):
        found = language.identify(spark.createDataFrame(rows, "doc_id string, text string"), samples | more).collect()
        assert all(r.lang_pred == r.doc_id for r in found)


def test_suffix_automaton_knows_exactly_the_substrings():
    rng = random.Random(3)
    codes = [rng.randrange(3) for _ in range(60)]
    table = language.suffix_automaton(codes, 3)
    parts = {tuple(codes[i:j]) for i in range(60) for j in range(i + 1, 61)}
    for _ in range(2000):
        word, state = [rng.randrange(3) for _ in range(rng.randint(1, 7))], 0
        for code in word:
            state = table[state, code]
            if not state:
                break
        assert bool(state) == (tuple(word) in parts)


def test_fingerprints(spark, docs, texts, empty):
    found = {r.doc_id: r for r in fingerprint.fingerprints(docs).collect()}
    bodies = [t or "" for _, t in texts]
    for (i, _), text, following in zip(texts, bodies, bodies[1:] + bodies[:1]):
        size = len(text) // 4
        changed = text[:len(text) - size] + following[:size]
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[0].fingerprint == found[30].fingerprint != found[1].fingerprint
    assert all(0 <= x <= 1 for r in found.values() for x in (r.near_edited, r.near_next))
    assert fingerprint.fingerprints(empty).count() == 0


def test_toxic_words_are_found_at_their_places(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(rng, ["ka", "lo", "mi", "tu", "re"], 40).split()
        if i % 5 == 0:  # made-up offences
            for word in ("grumpf", "Blork!"):
                words[rng.randrange(40)] = word
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows[:400], "doc_id long, text string, label int"))
    test = spark.createDataFrame(rows[400:] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    for r in toxicity.score(test, model, "doc_id", "text", F.col("label"), F.col("text").alias("body")).collect():
        assert (r.score >= 0.5) == bool(r.label)
        assert {r.body[s.start:s.end].lower() for s in r.spans} <= {"grumpf", "blork"} and bool(r.spans) == bool(r.label)
    kept = toxicity.without_toxic(test, model)
    assert kept.columns == test.columns and kept.agg(F.sum("label"), F.count("*")).first() == (0, 162)


def test_marginals_equal_enumeration():
    rng = np.random.RandomState(1)
    evidence, moves = rng.randn(1, 5), rng.randn(2, 2)
    weights, toxic = 0.0, np.zeros(5)
    for code in range(32):
        states = [code >> i & 1 for i in range(5)]
        w = np.exp(sum(evidence[0][states_i] for states_i, s in enumerate(states) if s) + sum(moves[a, b] for a, b in zip(states, states[1:])))
        weights, toxic = weights + w, toxic + w * np.array(states)
    assert np.allclose(toxicity.marginals(evidence, moves)[0][0], toxic / weights)


def test_quality_scores_separate_shouting_from_prose(spark):
    rng = random.Random(6)
    rows = [(i, t.upper().replace(" ", "!! ") if i % 4 == 0 else t, int(i % 4 > 0))
            for i in range(500) for t in [prose(rng, ["ka", "lo", "mi", "tu", "re"], 50)]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(frame.where("doc_id < 400"))
    found = quality.score(frame.where("doc_id >= 400"), model, "doc_id", "text", F.col("label")).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in found) >= 97
    odd = quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score and quality.fit(frame.where("label = 1")) is None


def test_questions_with_other_values_are_found(spark):
    item = "on the farm Anna keeps 12 goats and sells milk for 3.50 dollars a litre, so how much does Anna earn"
    other = item.replace("Anna", "Boris").replace("12", "7").replace("3.50", "4,25")
    mixed = item.replace("Anna keeps", "Boris keeps")
    rows = [(1, f"Some text. {item}? More text."), (2, f"intro words here {other}"), (3, f"intro words here {mixed}"), (4, None),
            (5, "on the farm there are many animals"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.same_values for r in templates.contaminated(docs, bench).collect()}
    # One changed name doesn't hide the long run that was copied.
    assert found == {(1, 10): True, (2, 10): False, (3, 10): False}
    assert templates.contaminated(docs, bench.limit(0)).count() == templates.contaminated(docs.limit(0), bench).count() == 0


def leaks(spark, items, texts):
    """Pairs of text and item numbers that are found, with whether the values are the item's own."""
    docs, bench = (spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (texts, items))
    return {(r.doc_id, r.item_id): r.same_values for r in templates.contaminated(docs, bench, item_id="doc_id").collect()}


def test_edited_and_partial_items_are_found(spark):
    rng = random.Random(7)
    items = [prose(rng, ["ka", "lo", "mi", "tu", "re", "so", "na"], n).split() for n in (15, 16, 24, 59)]
    inserted = [x[:len(x) // 2] + ["new"] + x[len(x) // 2:] for x in items]
    parts = [items[2][:13], items[3][20:50], items[3][:8], items[2][:6] + items[3][:6]]
    found = leaks(spark, [" ".join(x) for x in items], [f"before it {' '.join(x)} after it" for x in inserted + parts])
    assert found == {(0, 0): True, (1, 1): True, (2, 2): True, (3, 3): True, (4, 2): True, (5, 3): True}


def test_short_and_number_heavy_items_are_found(spark):
    items = ["What is the capital of France?", "Compute 12 + 45 - 7 * 3 + 18 - 4 + 9 * 2.", "Paris"]
    texts = [f"There is more text before it. {x} And there is more text after it." for x in items] + ["Paris"]
    texts.append(texts[1].replace("45", "46").replace("18", "11"))
    assert leaks(spark, items, texts) == {(0, 0): True, (1, 1): True, (3, 2): True}


def test_questions_with_other_names_are_found(spark):
    apples = "Anna has 5 apples. Anna buys 3 more apples. Anna gives 2 to a friend. How many apples does Anna have left?"
    trip = "On Monday Anna went to New York for 3 apples and 3 pears. How many pieces of fruit did Anna buy in New York?"
    texts = [apples.replace("Anna", "Boris"), apples.replace("Anna", "Mary Ann").replace("5", "9"), trip.replace("New York", "Boston"),
             trip.replace("3 apples", "4 apples").replace("3 pears", "7 pears"), "Anna has 5 apples. How many pears does Boris have?"]
    assert leaks(spark, [apples, trip], texts) == {(0, 0): False, (1, 0): False, (2, 1): False, (3, 1): False}
