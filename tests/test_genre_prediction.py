"""Predicted genres against plain counting, and what may not influence them."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelrules.operators.genre_prediction import predict_genres, share_right

TITLE = "tconst int, titleType string, startYear int, endYear int, runtimeMinutes int"


def _made_up_titles(count=300):
    """Made-up titles: each of 20 people works mostly in one genre; some titles lack fields, credits or genres."""
    rng, genres = random.Random(3), ["Comedy", "Crime", "Drama", "Western"]
    titles, has_genre, credits = [], [], []
    for i in range(1, count + 1):
        titles.append((i, rng.choice(["movie", "short"]), rng.choice([None, 1987, 1994]), rng.choice([None, None, 1999]), rng.choice([None, 20, 95])))
        genre = rng.randrange(4)
        if i % 11:
            credits += [(i, genre * 5 + rng.randrange(5)) for _ in range(rng.randrange(1, 4))]
        if i % 6:
            has_genre += [(i, genres[genre])] + [(i, "Drama")] * (genre != 2 and rng.random() < 0.4)
    return titles, has_genre, credits


def _predict(spark, titles, has_genre, credits):
    args = (spark.createDataFrame(titles, TITLE), spark.createDataFrame(has_genre, "tconst int, genreName string"),
            spark.createDataFrame(credits, "tconst int, nconst int"))
    return predict_genres(*args, F.col("tconst") % 10 == 7), args[1]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _by_counting(titles, has_genre, credits, caution=5.0):
    traits, own = defaultdict(set), defaultdict(set)
    for t, kind, start, end, length in titles:
        traits[t] |= {kind} | {("decade", start // 10) if start else None, "ended" if end else None, ("length", length // 15) if length else None}
    for t, person in credits:
        traits[t].add(("person", person))
    for t, genre in has_genre:
        own[t].add(genre)
    usual = Counter(g for t in own if t % 10 != 7 for g in own[t])
    seen = Counter((x, g) for t in own if t % 10 != 7 for g in own[t] for x in traits[t] if x)
    out = []
    for t in traits:
        if not own[t] or t % 10 == 7:
            def score(g):
                return math.log(usual[g] / usual.total()) + sum(
                    math.log1p(seen[x, g] / (caution * usual[g] / usual.total())) for x in traits[t] if x)
            out.append((t, min(usual, key=lambda g: (-round(score(g), 9), g)), bool(own[t])))
    return sorted(out)


def test_predictions_equal_plain_counting(spark):
    data = _made_up_titles()
    found, has_genre = _predict(spark, *data)
    assert _rows(found) == _by_counting(*data)
    assert share_right(found, has_genre).first().share_right > 0.7


def test_hidden_genres_teach_nothing(spark):
    titles, has_genre, credits = _made_up_titles(120)
    other = [(t, "Opera" if t % 10 == 7 else g) for t, g in has_genre]
    assert _rows(_predict(spark, titles, has_genre, credits)[0]) == _rows(_predict(spark, titles, other, credits)[0])


def test_without_genres_to_learn_from_there_are_no_rows(spark):
    titles, _, credits = _made_up_titles(20)
    assert _rows(_predict(spark, titles, [], credits)[0]) == []
    assert _rows(_predict(spark, titles, [(7, "Drama")], credits)[0]) == []
