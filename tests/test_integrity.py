"""Rules of the typed tables: every broken one is reported, for each row that breaks it."""

from reelrules.operators.integrity import table_violations


def test_broken_credits(spark):
    credits = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 5), (1, 6), (None, 5), (1, None)], "tconst int, nconst int")
    parents = {"title": spark.createDataFrame([(1,)], "tconst int"), "person": spark.createDataFrame([(5,)], "nconst int")}
    found = table_violations("directs", credits, parents)
    assert sorted(map(tuple, found.select("rule", "key").collect())) == [
        ("foreign_key:nconst", "1|6"), ("foreign_key:tconst", "2|5"), ("foreign_key:tconst", "2|5"),
        ("not_null:nconst", "1"), ("not_null:tconst", "5"), ("primary_key", "1|5"), ("primary_key", "2|5")]
    # The credits once for the key and the title and once for the person, and both parents.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
