"""Checking documents that arrive as JSON text against the rules of their collection.

Text is parsed into Spark's VARIANT type, which tells a field that was left out from one that is null and from one
of another type. Every field is checked on its own; documents without a broken rule are cast to the
collection's columns, the others stay as they came, with all their broken rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Field:
    """What a collection allows in one field; ``type`` is ``array<...>`` or a single value's type."""

    type: str
    required: bool = False
    nullable: bool = False
    longest: int | None = None
    least: float | None = None
    most: float | None = None


YEAR = Field("int", nullable=True)
IDS = Field("array<bigint>")
COLLECTIONS = {
    "titles": {
        "_id": Field("bigint", required=True), "primaryTitle": Field("string", required=True, longest=500),
        "originalTitle": Field("string", longest=500), "titleType": Field("string", required=True, longest=50),
        "isAdult": Field("boolean", required=True), "startYear": YEAR, "endYear": YEAR, "runtimeMinutes": YEAR,
        "genres": Field("array<string>"), "actors": IDS, "directors": IDS, "producers": IDS, "writers": IDS},
    "persons": {
        "_id": Field("bigint", required=True), "primaryName": Field("string", longest=255), "birthYear": YEAR, "deathYear": YEAR},
    "ratings": {
        "_id": Field("bigint", required=True), "averageRating": Field("double", required=True, least=0, most=10),
        "numVotes": Field("int", required=True, least=0)},
}


def part(value: Column, path: str = "$", kind: str = "variant") -> Column:
    return F.try_variant_get(value, path, kind)


def has_type(value: Column, kind: str) -> Column:
    """Whether a (not null) variant holds a value of the type; numbers without a fraction are whole."""
    name = F.schema_of_variant(value)
    if kind in ("string", "boolean"):
        return name == kind.upper()
    if kind.startswith("array"):
        return name.startswith("ARRAY")
    number = name.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if kind == "double":
        return number
    return number & (part(value, kind="double") % 1 == 0) & part(value, kind=kind).isNotNull()


def broken_rule(document: Column, name: str, field: Field) -> Column:
    """The first rule that a field breaks, or null."""
    value = part(document, f"$.{name}")
    null = F.schema_of_variant(value) == "VOID"
    rule = F.when(value.isNull(), F.lit("required" if field.required else None))
    rule = rule.when(null, F.lit(None if field.nullable else "type")).when(~F.coalesce(has_type(value, field.type), F.lit(False)), "type")
    if field.type.startswith("array"):
        item = field.type[6:-1]
        rule = rule.when(F.exists(part(value, kind="array<variant>"), lambda x: ~F.coalesce(has_type(x, item), F.lit(False))), "item_type")
    if field.longest:
        rule = rule.when(F.char_length(part(value, kind="string")) > field.longest, "max_length")
    for bound, outside in ((field.least, Column.__lt__), (field.most, Column.__gt__)):
        if bound is not None:
            rule = rule.when(outside(part(value, kind="double"), F.lit(bound)), "range")
    return rule


def check_documents(texts: DataFrame, fields: dict[str, Field]) -> DataFrame:
    """``text``, ``_id``, ``broken`` (pairs of field and rule) and ``document`` (typed) of each JSON text.

    A text that is no JSON object breaks the rule ``type`` of the field ``$``.
    """
    parsed = texts.select(F.col("value").alias("text"), F.try_parse_json("value").alias("v"))
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    rules = F.array(*[F.struct(F.lit(name).alias("field"), broken_rule(F.col("v"), name, field).alias("rule")) for name, field in fields.items()])
    whole = F.array(F.struct(F.lit("$").alias("field"), F.lit("type").alias("rule")))
    typed = F.struct(*[part(F.col("v"), f"$.{name}", field.type).alias(name) for name, field in fields.items()])
    return parsed.select("text", F.when(has_type(part(F.col("v"), "$._id"), "bigint"), part(F.col("v"), "$._id", "bigint")).alias("_id"),
                         F.when(is_object, F.filter(rules, lambda x: x["rule"].isNotNull())).otherwise(whole).alias("broken"),
                         typed.alias("document"))
