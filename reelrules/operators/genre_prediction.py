"""Predicting a title's genre from who worked on it and from its type, years and length.

Each credited person and each field value is a trait. A trait speaks for a genre by how much more often its
titles have that genre than all titles do (naive Bayes; what a trait says against all genres alike is left out,
as it doesn't change which one wins). Traits and genres are counted with ordinary aggregates, and a title meets
only the genres its own traits have been seen with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrules.session import shared_dir


def title_traits(title: DataFrame, credits: DataFrame) -> DataFrame:
    """``(tconst, trait)``: everything a title's genre is predicted from, once each. All titles share the trait ``any``."""
    fields = F.array(
        F.lit("any"),
        F.concat(F.lit("type "), "titleType"),
        F.concat(F.lit("decade "), F.floor(F.col("startYear") / 10).cast("string")),
        F.concat(F.lit("length "), F.floor(F.col("runtimeMinutes") / 15).cast("string")),
        F.when(F.col("endYear").isNotNull(), F.lit("ended")),
    )
    of_title = title.select("tconst", F.explode(F.array_compact(fields)).alias("trait"))
    people = credits.select("tconst", F.concat(F.lit("person "), F.col("nconst").cast("string")).alias("trait")).distinct()
    return of_title.unionByName(people)


def predict_genres(title: DataFrame, has_genre: DataFrame, credits: DataFrame, hidden: Column, caution: float = 5.0) -> DataFrame:
    """One genre for every title without any, and for those whose genres are ``hidden`` from learning.

    Returns ``tconst``, ``genreName`` and ``held_out`` (whether the title has genres that were hidden). A trait
    weighs as if it had been seen on ``caution`` more titles of the usual genres, so rare ones say little. A
    title without known traits gets the most frequent genre, and of equally likely genres the first by name
    wins. Without genres to learn from, there are no rows.
    """
    given = has_genre.select("tconst").distinct().withColumn("given", F.lit(True))
    marked = title.join(given, "tconst", "left").select(title["*"], F.coalesce("given", F.lit(False)).alias("given"), hidden.alias("hidden"))
    traits = title_traits(title, credits).join(marked.select("tconst", "given", "hidden"), "tconst")

    shown = has_genre.where(~hidden).select("tconst", "genreName").distinct()
    usual = shown.groupBy("genreName").agg(F.count(F.lit(1)).alias("titles"))
    usual = usual.select("genreName", (F.col("titles") / F.lit(max(1, shown.count()))).alias("share"))
    seen = (traits.where("given and not hidden").join(shown, "tconst")
            .groupBy("trait", "genreName").agg(F.count(F.lit(1)).alias("n")).join(usual, "genreName"))
    weight = F.when(F.col("trait") == "any", F.log("share")).otherwise(F.log1p(F.col("n") / (F.lit(caution) * F.col("share"))))
    # A trait has at most one entry for each genre. The model is checkpointed before the join: adaptive execution
    # can split a trait of very many titles only if the other side isn't an aggregate of the same stage.
    shared_dir(title.sparkSession)  # sets the checkpoint folder
    model = seen.groupBy("trait").agg(F.collect_list(F.struct("genreName", weight.alias("weight"))).alias("says")).checkpoint()

    # What traits say is spelt out, a row for each genre, only where all traits of a title are together.
    scores = (traits.where("hidden or not given").join(model, "trait")
              .select("tconst", (F.col("given") & F.col("hidden")).alias("held_out"), "says").repartition("tconst")
              .select("tconst", "held_out", F.inline("says"))
              .groupBy("tconst", "held_out", "genreName").agg(F.round(F.sum("weight"), 9).alias("score")))
    best = scores.groupBy("tconst", "held_out").agg(F.min(F.struct(-F.col("score"), "genreName")).alias("best"))
    return best.select("tconst", "best.genreName", "held_out")


def share_right(predicted: DataFrame, has_genre: DataFrame) -> DataFrame:
    """One row: how many titles were held out, and the share whose predicted genre is among their own."""
    own = has_genre.select("tconst", "genreName", F.lit(1).alias("own")).distinct()
    return (predicted.where("held_out").join(own, ["tconst", "genreName"], "left")
            .agg(F.count(F.lit(1)).alias("held_out"), (F.count("own") / F.count(F.lit(1))).alias("share_right")))
