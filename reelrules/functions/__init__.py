"""Column expressions that parse the catalogue's raw text."""

from reelrules.functions.parse import (
    MISSING, STANDARD_GENRES, null_if_missing, parse_prefixed_id, parse_int, parse_unsigned_int,
    parse_rating, rating_fits, flag_from_text, too_long, is_decimal_text,
)
