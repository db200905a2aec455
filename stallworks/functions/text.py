"""Case conversion, normalization and tokenization for place names and review comments."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Word boundaries for title casing: ASCII whitespace and punctuation.
# Apostrophes and digits are not delimiters.
WORD_DELIMITERS = " \t\n\v\f\r" + r'[](){}/|\<>!?@"^#$&~_,.:;*%+-'


def title_case_sql(text: str) -> str:
    """Return the SQL expression for `title_case`."""
    delimiters = "".join(f"\\x{ord(char):02x}" for char in WORD_DELIMITERS)
    tokens_sql = f"regexp_extract_all({text}, r'[^{delimiters}]+|[{delimiters}]+', 0)"
    capitalize_sql = "word -> upper(left(word, 1)) || lower(substr(word, 2))"
    return f"array_join(transform({tokens_sql}, {capitalize_sql}), '')"


def title_case(text: str) -> Column:
    """Convert a text column to title case, using `WORD_DELIMITERS` as word boundaries.

    Spark's `initcap` splits on spaces only, which leaves the second half of a hyphenated city
    name in lowercase.
    """
    return expr(title_case_sql(text))


def fold_name(name: str) -> Column:
    """Lowercase a name and strip accents and punctuation so spelling variants compare equal."""
    unaccented = regexp_replace(_normalize(col(name), "decompose"), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"[^\p{L}\p{Nd}]+", " "))


def words(*texts: str) -> Column:
    """Tokenize text columns into lowercase, NFC-normalized runs of letters, preserving order."""
    text = lower(_normalize(concat_ws(" ", *texts), "compose"))
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _normalize(text: Column, method: Literal["compose", "decompose"]) -> Column:
    """Normalize to Unicode NFC or NFD using the bundled ICU library, as Spark has no built-in."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    normalized = java_method(normalizer, lit(method), text, lit(False))
    # Skip the slow reflection call for ASCII text, which is already normalized.
    return when(octet_length(text) > length(text), normalized).otherwise(text)
