"""Formatting and parsing of standard log messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The message format: each error field, in order, mapped to its prefix.
# The ErrorLine prefix has no space after the dash.
MESSAGE_LABELS = {
    "error_number": "ErrorNumber - ",
    "error_state": " ; ErrorState - ",
    "error_procedure": " ; ErrorProcedure - ",
    "error_line": " ; ErrorLine -",
    "error_message": " ; ErrorMessage - ",
}

TRUNCATED_MESSAGE_TEXT = "(cut off before its error text)"

_NUMBER, _STATE, _PROCEDURE, _LINE, _TEXT = MESSAGE_LABELS.values()
_DIGITS_PATTERN = "[0-9]{0,9}"
_HEADER_PATTERN = rf"(?s)\A{_NUMBER}{_DIGITS_PATTERN}{_STATE}{_DIGITS_PATTERN}{_PROCEDURE}.*?{_LINE}{_DIGITS_PATTERN}(?={_TEXT})"


def format_message(severity: Column, fields: Mapping[str, Column]) -> Column:
    """Format a standard message, leaving null fields empty. Returns null unless severity > 0."""
    parts = []
    for name, label in MESSAGE_LABELS.items():
        parts += [F.lit(label), fields[name].cast("string")]
    return F.when(severity > 0, F.concat_ws("", *parts))


def extract_message_header(message: Column) -> Column:
    """Extract the header, up to and including the line number; null for non-standard messages.

    The procedure is matched non-greedily, so the error text may itself contain the separators.
    """
    return _null_if_empty(F.regexp_extract(message, _HEADER_PATTERN, 0))


def parse_message_fields(message: Column, header: Column) -> dict[str, Column]:
    """Parse the error fields from a message and its :func:`extract_message_header` result.

    A field is null if it is empty or the message has no header.
    """
    number_and_state = F.substring_index(header, _PROCEDURE, 1)
    line = F.substring_index(header, _LINE, -1)
    procedure_start = F.length(number_and_state) + len(_PROCEDURE)
    procedure_end = F.length(header) - F.length(line) - len(_LINE)
    number = F.substring_index(F.substring_index(header, _STATE, 1), _NUMBER, -1)
    procedure = F.substr(header, procedure_start + 1, procedure_end - procedure_start)
    return {
        "error_number": _null_if_empty(number).cast("int"),
        "error_state": _null_if_empty(
            F.substring_index(number_and_state, _STATE, -1)
        ).cast("int"),
        "error_procedure": _null_if_empty(procedure),
        "error_line": _null_if_empty(line).cast("int"),
        "error_message": _null_if_empty(
            F.substr(message, F.length(header) + len(_TEXT) + 1)
        ),
    }


def extract_error_text(message: Column, header: Column) -> Column:
    """Extract the error text from a standard message; return other messages unchanged.

    A standard message that is truncated before its error text returns ``TRUNCATED_MESSAGE_TEXT``.
    """
    return (
        F.when(
            header.isNotNull(), parse_message_fields(message, header)["error_message"]
        )
        .when(
            message.startswith(_NUMBER) & ~message.contains(_TEXT),
            TRUNCATED_MESSAGE_TEXT,
        )
        .otherwise(message)
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
