"""Raw text -> typed catalogue tables.

Each raw extract goes through the same shape of plan:

1. rows are gathered by key, the only time that whole rows are shuffled, and exact repeats collapse;
2. every cell is parsed with a null-on-failure expression and each failed rule becomes a
   reason string, so one bad cell rejects its row rather than the load;
3. a key carried by two different rows is rejected entirely (a count over the rows of each key);
4. surviving rows are projected to the typed schema.

Rejected rows keep their reasons, so the same plan feeds both the table and its quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrules.functions.parse import (
    MISSING, STANDARD_GENRES, flag_from_text, null_if_missing, parse_int, parse_prefixed_id,
    parse_rating, parse_unsigned_int, rating_fits, too_long,
)
from reelrules.session import WIDE_ROWS, spread
from reelrules.sources.raw import TITLE_COLUMNS

# Reasons a raw title row is rejected.
UNREPAIRABLE = "unrepairable"
BAD_TYPE = "bad_type"
MISSING_REQUIRED = "missing_required"
TOO_LONG = "too_long"
REPEATED_KEY = "repeated_key"
MALFORMED = "malformed"  # a people line without all its fields

# Principal categories that make up each credit table, and the crew list that adds to it.
CREDIT_SOURCES = {
    "directs": (["director"], "directors"),
    "writes": (["writer"], "writers"),
    "produces": (["producer"], None),
    "acts_in": (["actor", "actress"], None),
}


def failed(*pairs: tuple[Column, str]) -> Column:
    """An array of the reason names whose condition holds (null conditions count as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in pairs]),
        lambda r: r.isNotNull(),
    )


def distinct_rows(rows: DataFrame, key: Column) -> DataFrame:
    """The distinct rows with their ``_key``, and all rows of a key in one partition, where they can be compared."""
    return spread(rows.withColumn("_key", key), rows.count(), "_key", each=WIDE_ROWS).distinct()


def with_key_variants(rows: DataFrame, key: str, out: str = "variants", counted: Column | None = None) -> DataFrame:
    """Add the number of distinct rows sharing ``key``, of those where ``counted`` holds (default: all).

    ``rows`` must already be distinct; those of :func:`distinct_rows` are not shuffled again. A null key is
    nobody's variant. The rows of a key may exceed memory: Spark then keeps them on disk.
    """
    variants = F.count(F.lit(1) if counted is None else F.when(counted, 1)).over(Window.partitionBy(key))
    return rows.withColumn(out, F.when(F.col(key).isNull(), F.lit(1)).otherwise(variants))


# ---------------------------------------------------------------------------------------------
# Titles

def _fused() -> Column:
    """A damaged row: null ``genres`` and exactly one tab in ``primaryTitle``."""
    pt = F.col("primaryTitle")
    return F.col("genres").isNull() & pt.isNotNull() & (F.size(F.split(pt, "\t", -1)) == F.lit(2))


def _repaired_fields(fused: Column) -> list[Column]:
    """The nine title fields with a fused row's titles split and later fields moved back."""
    pt = F.col("primaryTitle")
    moves = [
        ("primaryTitle", F.substring_index(pt, "\t", 1)),
        ("originalTitle", F.substring_index(pt, "\t", -1)),
        ("isAdult", F.col("originalTitle")),
        ("startYear", F.col("isAdult")),
        ("endYear", F.col("startYear")),
        ("runtimeMinutes", F.col("endYear")),
        ("genres", F.col("runtimeMinutes")),
    ]
    return [F.col("tconst"), F.col("titleType")] + [
        F.when(fused, moved).otherwise(F.col(name)).alias(name) for name, moved in moves]


def repair_fused_titles(titles: DataFrame) -> DataFrame:
    """Undo the damage an unbalanced quote does to a raw title row.

    A damaged row has a null ``genres`` and both titles fused into ``primaryTitle`` by one
    tab, with every later field one column to the left. Such rows get the titles split and
    the fields moved back; ``repair`` is ``'repaired'``. Rows with a null ``genres`` that do
    not have exactly one tab are left as given with ``repair = 'rejected'``; all other rows
    get a null ``repair``. All values stay text.
    """
    flagged = titles.withColumn("_fused", _fused())
    status = (F.when(F.col("_fused"), F.lit("repaired"))
              .when(F.col("genres").isNull(), F.lit("rejected")).alias("repair"))
    return flagged.select(*_repaired_fields(F.col("_fused")), status)


def title_rows(title_basics: DataFrame) -> DataFrame:
    """Every distinct raw title row with its repair, typed values and rejection reasons.

    Columns: the nine raw fields (``raw_*``, as given), the repaired typed fields,
    ``genres_text`` (repaired genres text, ``\\N`` read as null) and ``reasons``.
    """
    key = F.coalesce(parse_prefixed_id(F.col("tconst"), "tt").cast("string"), F.col("tconst"))
    raw = distinct_rows(title_basics.select(TITLE_COLUMNS), key).withColumn("_fused", _fused())
    # Raw text and repaired text side by side; the repaired text with \N read as null.
    both = raw.select("_key", *[F.col(c).alias(f"raw_{c}") for c in TITLE_COLUMNS],
                      *_repaired_fields(F.col("_fused")))
    both = both.select("_key", *[f"raw_{c}" for c in TITLE_COLUMNS], "genres",
                       *[null_if_missing(F.col(c)).alias(f"v_{c}") for c in TITLE_COLUMNS])
    v = {c: F.col(f"v_{c}") for c in TITLE_COLUMNS}
    tconst = parse_prefixed_id(F.col("raw_tconst"), "tt")
    is_adult = flag_from_text(v["isAdult"])
    ints = {c: parse_unsigned_int(v[c]) for c in ("startYear", "endYear", "runtimeMinutes")}
    bad_type = (tconst.isNull()
                | (v["isAdult"].isNotNull() & is_adult.isNull())
                | F.greatest(*[(v[c].isNotNull() & ints[c].isNull()) for c in ints]))
    typed = both.select(
        "_key", *[f"raw_{c}" for c in TITLE_COLUMNS],
        tconst.alias("tconst"),
        v["titleType"].alias("titleType"),
        v["primaryTitle"].alias("primaryTitle"),
        v["originalTitle"].alias("originalTitle"),
        is_adult.alias("isAdult"),
        ints["startYear"].alias("startYear"),
        ints["endYear"].alias("endYear"),
        ints["runtimeMinutes"].alias("runtimeMinutes"),
        v["genres"].alias("genres_text"),
        failed(
            (F.col("genres").isNull(), UNREPAIRABLE),
            (bad_type, BAD_TYPE),
            (v["titleType"].isNull() | v["primaryTitle"].isNull() | v["isAdult"].isNull(),
             MISSING_REQUIRED),
            (too_long(v["titleType"], 50) | too_long(v["primaryTitle"], 500)
             | too_long(v["originalTitle"], 500), TOO_LONG),
        ).alias("reasons"),
    )
    typed = with_key_variants(typed, "_key")
    return typed.withColumn(
        "reasons",
        F.when(F.col("variants") > 1, F.array_append("reasons", F.lit(REPEATED_KEY)))
        .otherwise(F.col("reasons")),
    ).drop("variants", "_key")


TITLE_TABLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                       "startYear", "endYear", "runtimeMinutes"]


def kept_titles(rows: DataFrame) -> DataFrame:
    """Rows of :func:`title_rows` without a rejection reason."""
    return rows.where(F.size("reasons") == 0)


def clean_title(title_basics: DataFrame) -> DataFrame:
    """The typed title table: one row per surviving title; adult titles stay."""
    return kept_titles(title_rows(title_basics)).select(TITLE_TABLE_COLUMNS)


def rejected(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rejected rows with the raw text as given, one row per reason."""
    return rows.where(F.size("reasons") > 0).select(
        *[F.col(f"raw_{c}").alias(c) for c in columns], F.explode("reasons").alias("reason"))


def title_quarantine(title_basics: DataFrame) -> DataFrame:
    """Rejected distinct raw title rows, one row per reason."""
    return rejected(title_rows(title_basics), TITLE_COLUMNS)


def repaired_title_rows(title_basics: DataFrame) -> DataFrame:
    """Distinct raw rows with a null ``genres``, repaired where possible, all fields as text."""
    damaged = title_basics.select(TITLE_COLUMNS).where(F.col("genres").isNull()).distinct()
    return repair_fused_titles(damaged).withColumnRenamed("repair", "status")


def repaired_titles(title_basics: DataFrame) -> DataFrame:
    """Every raw title row (repeats kept) after the repair, as text."""
    return repair_fused_titles(title_basics.select(TITLE_COLUMNS)).drop("repair")


# ---------------------------------------------------------------------------------------------
# People

PERSON_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear"]


PERSON_RAW_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"]


def person_rows(name_basics: DataFrame) -> DataFrame:
    """Distinct raw people rows with typed values and rejection reasons."""
    key = F.coalesce(parse_prefixed_id(F.col("nconst"), "nm").cast("string"), F.col("nconst"))
    raw = distinct_rows(name_basics, key)
    name = null_if_missing(F.col("primaryName"))
    birth, death = null_if_missing(F.col("birthYear")), null_if_missing(F.col("deathYear"))
    nconst = parse_prefixed_id(F.col("nconst"), "nm")
    typed = raw.select(
        "_key", *[F.col(c).alias(f"raw_{c}") for c in PERSON_RAW_COLUMNS],
        nconst.alias("nconst"),
        name.alias("primaryName"),
        parse_int(birth).alias("birthYear"),
        parse_int(death).alias("deathYear"),
        failed(
            (nconst.isNull() | (birth.isNotNull() & parse_int(birth).isNull())
             | (death.isNotNull() & parse_int(death).isNull()), BAD_TYPE),
            (too_long(name, 255), TOO_LONG),
            (F.col("knownForTitles").isNull(), MALFORMED),
        ).alias("reasons"),
    )
    typed = with_key_variants(typed, "_key")
    return typed.withColumn(
        "reasons",
        F.when(F.col("variants") > 1, F.array_append("reasons", F.lit(REPEATED_KEY)))
        .otherwise(F.col("reasons")),
    ).drop("variants", "_key")


def clean_person(name_basics: DataFrame) -> DataFrame:
    """The typed person table; names are kept exactly as given (``\\N`` becomes null)."""
    return person_rows(name_basics).where(F.size("reasons") == 0).select(PERSON_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Ratings

RATING_COLUMNS = ["tconst", "averageRating", "numVotes"]
OUT_OF_RANGE = "out_of_range"
ORPHAN = "orphan"


def rating_rows(title_ratings: DataFrame, title_keys: DataFrame | None) -> DataFrame:
    """Distinct raw ratings with typed values and reasons; ``title_keys`` adds the orphan rule."""
    tconst = parse_prefixed_id(F.col("tconst"), "tt")
    raw = distinct_rows(title_ratings.select(RATING_COLUMNS), F.coalesce(tconst.cast("string"), F.col("tconst")))
    rating = parse_rating(null_if_missing(F.col("averageRating")))
    votes = parse_int(null_if_missing(F.col("numVotes")))
    typed = raw.select(
        "_key", F.col("tconst").alias("raw_tconst"),
        F.col("averageRating").alias("raw_averageRating"),
        F.col("numVotes").alias("raw_numVotes"),
        tconst.alias("tconst"),
        F.when(rating_fits(rating), rating.cast("decimal(3,1)")).alias("averageRating"),
        votes.alias("numVotes"),
        failed(
            (tconst.isNull() | rating.isNull() | ~rating_fits(rating) | votes.isNull(), BAD_TYPE),
            ((rating < 0) | (rating > 10) | (votes < 0), OUT_OF_RANGE),
        ).alias("reasons"),
    )
    # A row that is rejected anyway doesn't make a valid one ambiguous.
    valid = F.size("reasons") == 0
    typed = with_key_variants(typed, "_key", counted=valid)
    typed = typed.withColumn(
        "reasons",
        F.when(valid & (F.col("variants") > 1), F.array_append("reasons", F.lit(REPEATED_KEY)))
        .otherwise(F.col("reasons")),
    ).drop("variants", "_key")
    if title_keys is None:
        return typed
    keys = title_keys.select(F.col("tconst").alias("_title"), F.lit(True).alias("_known"))
    typed = typed.join(keys, typed.tconst == keys._title, "left")
    return typed.withColumn(
        "reasons",
        F.when(F.col("tconst").isNotNull() & F.col("_known").isNull(),
               F.array_append("reasons", F.lit(ORPHAN))).otherwise(F.col("reasons")),
    ).drop("_title", "_known")


def clean_rating(title_ratings: DataFrame, title_keys: DataFrame) -> DataFrame:
    """The typed rating table: valid, unambiguous ratings of kept titles."""
    return (rating_rows(title_ratings, title_keys).where(F.size("reasons") == 0)
            .select(RATING_COLUMNS))


# ---------------------------------------------------------------------------------------------
# Genres

def genre_table(spark) -> DataFrame:
    """The genre dimension, seeded with the 28 standard names."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(g) for g in STANDARD_GENRES])).alias("genreName"))


def genre_pieces(titles_with_genres: DataFrame) -> DataFrame:
    """``(tconst, genreName)`` for every comma-separated piece of ``genres_text`` (distinct)."""
    return (titles_with_genres.where(F.col("genres_text").isNotNull())
            .select("tconst", F.explode(F.split("genres_text", ",", -1)).alias("genreName"))
            .distinct())


def is_standard_genre(c: Column) -> Column:
    return c.isin(*STANDARD_GENRES)


def build_has_genre(kept: DataFrame) -> DataFrame:
    """The title-genre bridge: pieces that name a standard genre, compared exactly."""
    return genre_pieces(kept).where(is_standard_genre(F.col("genreName")))


# ---------------------------------------------------------------------------------------------
# Credits

def raw_credit_pairs(title_crew: DataFrame, title_principals: DataFrame, table: str) -> DataFrame:
    """``(tconst, nconst)`` raw text pairs feeding one credit table, repeats kept."""
    categories, crew_column = CREDIT_SOURCES[table]
    pairs = (title_principals.where(F.col("category").isin(*categories))
             .select("tconst", "nconst"))
    if crew_column is not None:
        listed = F.col(crew_column)
        crew = (title_crew.where(listed.isNotNull() & (listed != F.lit(MISSING)))
                .select("tconst", F.explode(F.split(listed, ",", -1)).alias("nconst")))
        pairs = crew.unionByName(pairs)
    return pairs


def credit_candidates(title_crew: DataFrame, title_principals: DataFrame, table: str) -> DataFrame:
    """Distinct parsed ``(tconst, nconst)`` pairs of one credit table, before the key filter."""
    pairs = raw_credit_pairs(title_crew, title_principals, table).distinct()
    parsed = pairs.select(parse_prefixed_id("tconst", "tt").alias("tconst"),
                          parse_prefixed_id("nconst", "nm").alias("nconst"))
    return parsed.where(F.col("tconst").isNotNull() & F.col("nconst").isNotNull()).distinct()


def labelled_principal_pairs(title_principals: DataFrame) -> DataFrame:
    """``(credit_table, tconst, nconst)`` raw text of the principal rows of the four credit
    tables, each category mapped to its table, in one scan."""
    label = F.lit(None).cast("string")
    for table, (categories, _) in reversed(list(CREDIT_SOURCES.items())):
        label = F.when(F.col("category").isin(*categories), F.lit(table)).otherwise(label)
    every_category = [c for categories, _ in CREDIT_SOURCES.values() for c in categories]
    return (title_principals.where(F.col("category").isin(*every_category))
            .select(label.alias("credit_table"), "tconst", "nconst"))


def labelled_crew_pairs(title_crew: DataFrame) -> DataFrame:
    """``(credit_table, tconst, nconst)`` raw text from both crew lists, in one scan."""
    lists = [F.struct(F.lit(table).alias("credit_table"), F.col(column).alias("listed"))
             for table, (_, column) in CREDIT_SOURCES.items() if column is not None]
    return (title_crew.select("tconst", F.explode(F.array(*lists)).alias("l"))
            .where(F.col("l.listed").isNotNull() & (F.col("l.listed") != F.lit(MISSING)))
            .select(F.col("l.credit_table").alias("credit_table"), "tconst",
                    F.explode(F.split("l.listed", ",", -1)).alias("nconst")))


def labelled_credit_pairs(title_crew: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Raw text pairs of all four credit tables, repeats kept: one scan of each source
    instead of one per credit table."""
    return labelled_crew_pairs(title_crew).unionByName(labelled_principal_pairs(title_principals))


def parse_credit_pairs(pairs: DataFrame) -> DataFrame:
    """Labelled raw pairs with both ids parsed; pairs whose ids do not parse are dropped."""
    parsed = pairs.select("credit_table", parse_prefixed_id("tconst", "tt").alias("tconst"),
                          parse_prefixed_id("nconst", "nm").alias("nconst"))
    return parsed.where(F.col("tconst").isNotNull() & F.col("nconst").isNotNull())


def all_credit_candidates(title_crew: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Distinct parsed ``(credit_table, tconst, nconst)`` of all credit tables, before the key filter."""
    return parse_credit_pairs(labelled_credit_pairs(title_crew, title_principals)).distinct()


def checked_credits(title_crew: DataFrame, title_principals: DataFrame, title_keys: DataFrame,
                    person_keys: DataFrame) -> DataFrame:
    """Every distinct credit of the four tables, marked as ``kept`` or not.

    ``missing`` names the parents (``title``, ``person``) that don't exist. Where an id does not parse,
    ``raw_tconst`` and ``raw_nconst`` hold the text as given.
    """
    pairs = labelled_credit_pairs(title_crew, title_principals)
    tconst, nconst = parse_prefixed_id("tconst", "tt"), parse_prefixed_id("nconst", "nm")
    bad = tconst.isNull() | nconst.isNull()
    pairs = pairs.select("credit_table", tconst.alias("tconst"), nconst.alias("nconst"),
                         F.when(bad, F.col("tconst")).alias("raw_tconst"),
                         F.when(bad, F.col("nconst")).alias("raw_nconst"))
    return mark_parents(pairs, title_keys, person_keys, title_crew.count() + title_principals.count())


def mark_parents(pairs: DataFrame, title_keys: DataFrame, person_keys: DataFrame, rows: int) -> DataFrame:
    """The distinct credits with the parents that are ``missing`` and whether they are ``kept``.

    ``rows`` says about how many ``pairs`` there are. Repeats collapse behind the title lookup, which has gathered the credits of a title already.
    """
    titles = title_keys.select("tconst", F.lit(True).alias("has_title"))
    people = person_keys.select("nconst", F.lit(True).alias("has_person"))
    pairs = spread(pairs, rows, "tconst").join(titles, "tconst", "left").distinct()
    pairs = spread(pairs, rows, "nconst").join(people, "nconst", "left")
    missing = failed((F.col("tconst").isNotNull() & F.col("has_title").isNull(), "title"),
                     (F.col("nconst").isNotNull() & F.col("has_person").isNull(), "person"))
    return pairs.select("tconst", "nconst", "raw_tconst", "raw_nconst", missing.alias("missing"),
                        (F.col("has_title").isNotNull() & F.col("has_person").isNotNull()).alias("kept"), "credit_table")


def orphan_credits(rows: DataFrame) -> DataFrame:
    """Credits of :func:`checked_credits` whose title or person is missing, one row for each."""
    parsed = rows.where("kept = 'false' and tconst is not null and nconst is not null")
    return parsed.select("credit_table", "tconst", "nconst", F.explode("missing").alias("parent_table"))


def keep_known(pairs: DataFrame, title_keys: DataFrame, person_keys: DataFrame) -> DataFrame:
    """Pairs whose title and person both exist (two semi joins); other columns are kept."""
    return (pairs.join(title_keys.select("tconst"), "tconst", "left_semi")
            .join(person_keys.select("nconst"), "nconst", "left_semi")
            .select(*pairs.columns))
