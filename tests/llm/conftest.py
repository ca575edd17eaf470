import random

import pytest

SCHEMA = "doc_id long, text string, id long, tag string, hits string, rest int, part int, label int"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, one very long text, and empty, null and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abdeiklnorstéß") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=40))
    base = rng.choices(words, k=150)
    near = [" ".join(w if rng.random() > 0.006 else "changed" for w in base) for _ in range(12)]
    shared = [f"{a}\n{passage}  {b}" for a, b in zip(prose[:8], prose[8:16])]
    odd = [None, "", " ", "\t\n", "one", "two words", "ab" * 3000, "漢字かな " * 40, "x\0y  z ", "Go go GO go go go go go go go go go go go go"]
    long = " ".join(rng.choices(words, k=20_000))
    rows = [*prose, *prose[:6], *near, *shared, *odd, long]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, -1, "t", None, 7, 3, 0) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
