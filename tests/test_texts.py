"""Tests for formatting and parsing log messages and parsing extract lines, using synthetic data."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from daybook.functions import parsing
from daybook.functions.messages import (
    MESSAGE_LABELS,
    format_message,
    extract_message_header,
    parse_message_fields,
)
from daybook.operators.extracts import get_failed_lines, parse_valid_lines
from daybook.sources.tables import ETL_ERROR, STAGE_EXTRACT
from tests.support import to_multiset, create_df, records


def create_error_message_df(spark, errors):
    fields = {field: F.col(field) for field in MESSAGE_LABELS}
    message = format_message(F.col("error_severity"), fields)
    return create_df(spark, ETL_ERROR, errors).withColumn("message", message)


def test_formats_standard_message_unless_severity_is_zero_or_null(spark):
    error = dict(zip(MESSAGE_LABELS, (50000, 1, None, 7, "No luck")))
    df = create_error_message_df(
        spark, [{**error, "error_severity": level} for level in (16, 0, None)]
    )
    assert [row.message for row in df.collect()] == [
        "ErrorNumber - 50000 ; ErrorState - 1 ; ErrorProcedure -  ; ErrorLine -7"
        " ; ErrorMessage - No luck",
        None,
        None,
    ]


def test_message_fields_round_trip(spark):
    numbers = [None, 0, 999_999_999]
    texts = [
        None,
        " a\nb ",
        "🔧",
        " ; ErrorState - 4 ; ErrorProcedure - ",
        "ErrorNumber - ",
    ]
    procedures = [*texts, "x ; ErrorLine -1", " ; ErrorMessage - "]
    messages = [*texts, "y ; ErrorLine -2 ; ErrorMessage - z"]
    errors = [
        {"error_severity": 16, **dict(zip(MESSAGE_LABELS, values))}
        for values in product(numbers, numbers, procedures, numbers, messages)
    ]
    df = create_error_message_df(spark, errors)
    message = F.col("message")
    assert to_multiset(
        df.withColumns(parse_message_fields(message, extract_message_header(message)))
    ) == to_multiset(df)


@pytest.mark.parametrize(
    ("form", "accepted", "refused"),
    [
        (
            parsing.DIGITS,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["-1", "9" * 19, "1\n", "\t1", "１"],
        ),
        (parsing.INTEGER, {"-0": 0, "-12": -12}, ["+1", "1e3", "1.0", "-"]),
        (
            parsing.AMOUNT,
            {"-1.5": Decimal("-1.5")},
            ["1.", ".5", "1,5", "1.234", "1" * 11],
        ),
        (
            parsing.DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            [
                "2023-02-29",
                "00000101",
                "2024-0229",
                "2024-2-9",
                "20241301",
                "2024",
                "20240229\n",
            ],
        ),
        (parsing.bounded_text_format(2), {"🔧🔧": "🔧🔧"}, ["abc"]),
    ],
)
def test_format_parses_valid_strings_and_rejects_invalid_ones(
    spark, form, accepted, refused
):
    df = spark.createDataFrame(
        [(text,) for text in (*accepted, *refused)], "text string"
    )
    valid_df = df.filter(form.accepts(df.text)).select("text", form.convert(df.text))
    assert dict(valid_df.collect()) == accepted


def test_line_parses_with_defaults_or_reports_first_invalid_column(spark):
    lines = [
        {"line_id": 1, "document_no": " 5 ", "posting_date": "  "},
        {"line_id": 2, "document_no": "", "amount": "x"},
        {"line_id": 3, "document_no": "5", "posting_date": "31.12.2024", "amount": "x"},
    ]
    df = create_df(spark, STAGE_EXTRACT, lines)
    assert to_multiset(parse_valid_lines(df)) == {
        (1, None, 5, None, date(1900, 1, 1), 0, "", None): 1
    }
    second, third = records(get_failed_lines(df).orderBy("line_id"))
    assert (second["failed_column"], third["failed_column"]) == (
        "document_no",
        "posting_date",
    )
    assert third["reason"].endswith("but got: 31.12.2024")
