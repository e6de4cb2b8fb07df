"""Column expressions for text, and the word definition shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, the same six characters as Python's ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 (unchecked by Parquet) with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    """Split a text into words; null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def first_words(text: Column | str, count: Column) -> Column:
    """Return the first ``count`` words of a text, each with its trailing whitespace."""
    tokens = F.regexp_extract_all(
        null_to_empty(text), F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return F.array_join(F.slice(tokens, 1, count.cast("int")), "")


def utf8_size(text: Column | str) -> Column:
    """Return the size of a text in UTF-8 bytes, or 0 for null."""
    return F.octet_length(null_to_empty(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, not per element of a loop in ``body``."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
