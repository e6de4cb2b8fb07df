"""Parse raw extract lines, reporting malformed lines without failing the load.

Values are trimmed before parsing, and empty strings become null. All functions also support
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import parsing
from daybook.operators.calendars import DEFAULT_DATE
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import STAGE_EXTRACT

# Maps each typed field to its text format, in validation order.
Layout = Mapping[Field, parsing.TextFormat]

MAX_NOTE_LENGTH = 256

DOCUMENT_LAYOUT = {
    Field("document_no", "bigint", required=True): parsing.DIGITS,
    Field("modified_ms", "bigint"): parsing.INTEGER,
    Field("posting_date", "date", default=DEFAULT_DATE): parsing.DATE,
    Field("amount", "decimal(12,2)", default=Decimal(0)): parsing.AMOUNT,
    Field("note", "string", default=""): parsing.bounded_text_format(MAX_NOTE_LENGTH),
}

_LINE_ID_FIELDS = STAGE_EXTRACT["line_id"], STAGE_EXTRACT["source_system_id"]

DOCUMENT_LINE = TableSpec(
    "document_line", (*_LINE_ID_FIELDS, *DOCUMENT_LAYOUT), key=("line_id",)
)

FAILED_LINE = TableSpec(
    "document_line_failed",
    (
        *_LINE_ID_FIELDS,
        STAGE_EXTRACT["received_at"],
        Field("failed_column", "string", required=True),
        Field("reason", "string", required=True),
    ),
    key=("line_id",),
)


def _get_field_text(field: Field) -> Column:
    return parsing.trim_to_null(F.col(field.name))


def _first_failed_column(layout: Layout) -> Column:
    """Return the name of the first malformed or missing required column, or null if none."""
    failures = []
    for field, text_format in layout.items():
        text = _get_field_text(field)
        is_invalid = F.when(text.isNull(), field.required).otherwise(
            ~text_format.accepts(text)
        )
        failures.append(F.when(is_invalid, field.name))
    return F.coalesce(*failures)


def parse_valid_lines(
    lines_df: DataFrame, layout: Layout = DOCUMENT_LAYOUT
) -> DataFrame:
    """Return valid lines, with strings parsed to typed values and nulls replaced by defaults."""
    parsed_cols = {
        field.name: F.coalesce(
            text_format.convert(_get_field_text(field)), field.literal(field.default)
        )
        for field, text_format in layout.items()
    }
    return lines_df.filter(_first_failed_column(layout).isNull()).withColumns(
        parsed_cols
    )


def get_failed_lines(
    lines_df: DataFrame, layout: Layout = DOCUMENT_LAYOUT
) -> DataFrame:
    """Return invalid lines with the first ``failed_column`` and a ``reason`` quoting its value."""
    failed_column = F.col("failed_column")

    def build_reason(field: Field, text_format: parsing.TextFormat) -> Column:
        prefix = F.lit(f"Column {field.name} takes {text_format.description} but got: ")
        return F.when(failed_column == field.name, F.concat_ws("", prefix, field.name))

    return (
        lines_df.withColumn("failed_column", _first_failed_column(layout))
        .filter(failed_column.isNotNull())
        .withColumn(
            "reason", F.coalesce(*(build_reason(*item) for item in layout.items()))
        )
    )
