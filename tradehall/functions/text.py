"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
)

from tradehall.functions import ColumnOrName

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def folded(text: ColumnOrName) -> Column:
    """Lowercase and trim spaces. Other whitespace, accents and the Unicode normalization form are unchanged."""
    return lower(trim(text))


def words(text: ColumnOrName) -> Column:
    """Return the distinct alphanumeric tokens of the lowercased text, or an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))


def tokenize(text: ColumnOrName) -> Column:
    """Return all alphanumeric tokens in order, each lowercased individually, or an empty array for null."""
    return transform(
        regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0),
        lambda word: lower(word),
    )
