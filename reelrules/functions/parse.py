"""Parsing of raw catalogue text into typed values.

Every function returns a Column that is null when the text does not parse, so that
callers can both keep the typed value and flag the failure without raising (ANSI
mode would otherwise fail the whole job on one bad cell).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw files' spelling of a missing value: a backslash followed by N.
MISSING = "\\N"

# The 28 standard genre names that seed the genre dimension.
STANDARD_GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "Film-Noir", "Game-Show", "History",
    "Horror", "Music", "Musical", "Mystery", "News", "Reality-TV", "Romance", "Sci-Fi",
    "Short", "Sport", "Talk-Show", "Thriller", "War", "Western",
)

_UNSIGNED = r"\A[0-9]+\z"
_SIGNED = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """Read the missing-value sentinel as SQL null."""
    return F.nullif(_col(c), F.lit(MISSING))


def parse_prefixed_id(c, prefix: str) -> Column:
    """``tt0000042`` -> 42: strip one leading prefix; the rest must be ASCII digits fitting an int."""
    c = _col(c)
    digits = F.regexp_extract(c, rf"\A{prefix}([0-9]+)\z", 1)
    return F.when(c.rlike(rf"\A{prefix}[0-9]+\z"), digits.try_cast("int"))


def parse_unsigned_int(c) -> Column:
    """Digits only, within 32 bits; leading zeros are ignored."""
    c = _col(c)
    return F.when(c.rlike(_UNSIGNED), c.try_cast("int"))


def parse_int(c) -> Column:
    """An optional minus sign and digits, within 32 bits."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED), c.try_cast("int"))


def is_decimal_text(c) -> Column:
    return _col(c).rlike(_DECIMAL)


def parse_rating(c) -> Column:
    """A decimal text rounded half away from zero to one decimal (null if not a number)."""
    c = _col(c)
    return F.round(F.when(c.rlike(_DECIMAL), c.try_cast("decimal(38,18)")), 1)


def rating_fits(rounded: Column) -> Column:
    """The rounded rating fits DECIMAL(3,1): at most two integer digits."""
    return F.abs(rounded) < F.lit(100)


def flag_from_text(c) -> Column:
    """``'1'`` -> true, ``'0'`` -> false, anything else -> null."""
    c = _col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def too_long(c, limit: int) -> Column:
    """Longer than ``limit`` characters, counted as Unicode code points; false for null."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(limit), F.lit(False))
