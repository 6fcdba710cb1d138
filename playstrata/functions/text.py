"""Normalization and tokenization of user-entered titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(title: Column) -> Column:
    """Lowercase a title, collapse each run of Unicode whitespace to a single space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(title), r"\p{IsWhite_Space}+", " "))


def distinct_words(text: Column) -> Column:
    """Tokenize text in any script into distinct, case-folded words. Symbols such as emoji count as words."""
    case_folded = F.lower(F.upper(text))
    return F.array_distinct(
        F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
    )
