"""Expressions for parsing and normalizing free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

_WORD = r"[\p{L}\p{N}]+"
_WHITE_SPACE = r"\p{IsWhite_Space}+"
# Supported age formats: 'P34Y', '34' and '34 years'.
_AGE = r"\A(P[0-9]{1,3}Y|[0-9]{1,3}( years)?)\z"


def words(name: str) -> Column:
    """Tokenize into lowercase runs of Unicode letters and digits, in order; empty for null."""
    tokens = regexp_extract_all(coalesce(name, lit("")), lit(_WORD), 0)
    return transform(tokens, lower)


def fold_spelling(name: str) -> Column:
    """Lowercase the text, collapse Unicode whitespace to single spaces, and trim."""
    return trim(regexp_replace(lower(name), _WHITE_SPACE, " "))


def age_in_years(name: str) -> Column:
    """Parse an age string into years; null if the format is unsupported."""
    return when(
        col(name).rlike(_AGE), regexp_extract(name, "[0-9]+", 0).try_cast("int")
    )
