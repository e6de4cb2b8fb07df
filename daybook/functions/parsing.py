"""Validation and type conversion for raw text fields.

A plain cast would also accept exponents, plus signs, tabs, partial dates and excess decimals, so
each value must first fully match its allowed format. These expressions never raise.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TextFormat(NamedTuple):
    """A format's validator and converter. Use ``convert`` only on values that pass ``accepts``."""

    description: str
    accepts: Callable[[Column], Column]
    convert: Callable[[Column], Column]


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if empty. Other whitespace is preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def _number(description: str, pattern: str, data_type: str) -> TextFormat:
    return TextFormat(
        description,
        accepts=lambda text: text.rlike(rf"\A{pattern}\z"),
        convert=lambda text: text.try_cast(data_type),
    )


def _to_date(text: Column) -> Column:
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, iso_date).otherwise(text).try_cast("date")


def _is_date(text: Column) -> Column:
    return (
        text.rlike(r"\A(?!0000)[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}\z")
        & _to_date(text).isNotNull()
    )


DIGITS = _number("1 to 18 digits", "[0-9]{1,18}", "bigint")
INTEGER = _number("a whole number of up to 18 digits", "-?[0-9]{1,18}", "bigint")
AMOUNT = _number(
    "an amount of up to 10 digits and 2 decimals",
    r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    "decimal(12,2)",
)
DATE = TextFormat(
    "a date from year 1 on, written yyyy-MM-dd or yyyyMMdd", _is_date, _to_date
)


def bounded_text_format(max_length: int) -> TextFormat:
    """Return a format that accepts any string of at most ``max_length`` code points."""
    description = f"at most {max_length} characters"
    return TextFormat(
        description, lambda text: F.length(text) <= max_length, lambda text: text
    )
