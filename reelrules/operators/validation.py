"""Document validation: the rules of the titles and persons collections as queries.

Each check returns ``(_id, field, rule)`` rows, one per broken rule, so invalid documents
can be quarantined with their reasons while valid ones are written. A null field counts as
present with the value null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TITLE_REQUIRED = ["_id", "primaryTitle", "titleType", "isAdult"]
TITLE_NOT_NULL = ["originalTitle", "genres", "actors", "directors", "producers", "writers"]
TITLE_MAX_LENGTH = {"primaryTitle": 500, "originalTitle": 500, "titleType": 50}
TITLE_ARRAYS = ["genres", "actors", "directors", "producers", "writers"]

PERSON_REQUIRED = ["_id"]
PERSON_NOT_NULL = ["primaryName"]
PERSON_MAX_LENGTH = {"primaryName": 255}


def _checks(columns: list[str], required: list[str], not_null: list[str],
            max_length: dict[str, int], arrays: list[str]) -> list[tuple[str, str, Column]]:
    """``(field, rule, broken)`` for every rule that applies to a document with ``columns``."""
    present = set(columns)
    checks = []
    for f in required:
        checks.append((f, "required", F.col(f).isNull() if f in present else F.lit(True)))
    for f in not_null:
        if f in present:
            checks.append((f, "not_null", F.col(f).isNull()))
    for f, n in max_length.items():
        if f in present:
            checks.append((f, "max_length", F.char_length(f) > F.lit(n)))
    for f in arrays:
        if f in present:
            checks.append((f, "null_element", F.exists(f, lambda x: x.isNull())))
    return checks


def _violations(docs: DataFrame, required: list[str], not_null: list[str],
                max_length: dict[str, int], arrays: list[str]) -> DataFrame:
    broken = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
        for field, rule, cond in _checks(docs.columns, required, not_null, max_length, arrays)])
    found = docs.select("_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("v"))
    return found.select("_id", "v.field", "v.rule").distinct()


def _any_broken(columns: list[str], *rules) -> Column:
    conds = [F.coalesce(cond, F.lit(False)) for _, _, cond in _checks(columns, *rules)]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def title_document_invalid(columns: list[str]) -> Column:
    """True for a title document that breaks any rule (one expression, for single-pass checks)."""
    return _any_broken(columns, TITLE_REQUIRED, TITLE_NOT_NULL, TITLE_MAX_LENGTH, TITLE_ARRAYS)


def person_document_invalid(columns: list[str]) -> Column:
    return _any_broken(columns, PERSON_REQUIRED, PERSON_NOT_NULL, PERSON_MAX_LENGTH, [])


def rating_document_invalid() -> Column:
    return (F.col("_id").isNull() | F.col("averageRating").isNull() | F.col("numVotes").isNull()
            | ~F.coalesce(F.col("averageRating").between(0, 10), F.lit(False))
            | ~F.coalesce(F.col("numVotes") >= 0, F.lit(False)))


def validate_title_documents(docs: DataFrame) -> DataFrame:
    """Broken rules of title documents: required, not-null, maximum length, null elements."""
    return _violations(docs, TITLE_REQUIRED, TITLE_NOT_NULL, TITLE_MAX_LENGTH, TITLE_ARRAYS)


def validate_person_documents(docs: DataFrame) -> DataFrame:
    """Broken rules of person documents: required id, not-null name, maximum name length."""
    return _violations(docs, PERSON_REQUIRED, PERSON_NOT_NULL, PERSON_MAX_LENGTH, [])


def validate_rating_documents(docs: DataFrame) -> DataFrame:
    """Broken rules of rating documents: all fields required, rating in [0, 10], votes >= 0."""
    frames = [docs.where(F.col(f).isNull())
              .select("_id", F.lit(f).alias("field"), F.lit("required").alias("rule"))
              for f in ("_id", "averageRating", "numVotes")]
    frames.append(docs.where((F.col("averageRating") < 0) | (F.col("averageRating") > 10))
                  .select("_id", F.lit("averageRating").alias("field"), F.lit("range").alias("rule")))
    frames.append(docs.where(F.col("numVotes") < 0)
                  .select("_id", F.lit("numVotes").alias("field"), F.lit("range").alias("rule")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def split_valid(docs: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid documents, invalid documents with a ``violations`` array)``.

    Documents are matched to their violations by ``_id``; a document with a null ``_id``
    is always invalid.
    """
    bad_ids = violations.where(F.col("_id").isNotNull()).select("_id").distinct()
    valid = docs.where(F.col("_id").isNotNull()).join(bad_ids, "_id", "left_anti")
    grouped = (violations.groupBy("_id")
               .agg(F.array_sort(F.collect_set(F.struct("field", "rule"))).alias("violations")))
    invalid = (docs.join(bad_ids, "_id", "left_semi").join(grouped, "_id", "left")
               .unionByName(docs.where(F.col("_id").isNull()).withColumn(
                   "violations", F.array(F.struct(F.lit("_id").alias("field"),
                                                  F.lit("required").alias("rule"))))))
    return valid, invalid
