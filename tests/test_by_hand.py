"""Test reports against hand-computed results on small inputs with ties, nulls and boundaries."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from daybook.catalog import discover_entry_points
from daybook.jobs import facts
from daybook.sources.landing import read_table
from daybook.sources.tables import HOLIDAY, LANDED_TABLES, STAGE_RECORD
from daybook.sources.warehouse import Warehouse
from tests.support import to_multiset, land_rows

PARSERS = {
    "string": lambda text: text.strip("'"),
    "boolean": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
    "double": float,
}


def parse_table(text, column_types):
    """Parse a pipe-delimited table with a header. Empty cells are null; quotes preserve spaces."""
    columns, *lines = (
        list(map(str.strip, line.split("|"))) for line in text.strip().split("\n")
    )
    parsers = [
        PARSERS.get(column_types[name].partition("(")[0], int) for name in columns
    ]
    cells = (zip(parsers, line, strict=True) for line in lines)
    return columns, [
        tuple(parse(cell) if cell else None for parse, cell in line) for line in cells
    ]


def assert_rows(actual_df, expected_text):
    columns, expected_rows = parse_table(expected_text, dict(actual_df.dtypes))
    assert to_multiset(actual_df.select(columns)) == Counter(expected_rows)


@pytest.fixture
def landed(tmp_path):
    """Return a function that writes landing tables from text, leaving unspecified tables empty."""

    def land_tables(**table_texts):
        for spec in LANDED_TABLES:
            column_types = {field.name: field.type for field in spec.fields}
            columns, rows = parse_table(
                table_texts.get(spec.name, spec.columns[0]), column_types
            )
            land_rows(tmp_path, spec, [dict(zip(columns, row)) for row in rows])
        return str(tmp_path)

    return land_tables


@pytest.fixture
def report(spark, landed):
    return lambda name, **table_texts: discover_entry_points()[name](
        spark, landed(**table_texts)
    )


def test_minute_volume_local_times(report):
    events = """
        event_id | ts
        1        | 2024-03-10 06:59:59.999999
        2        | 2024-03-10 07:00
        3        | 2024-03-10 07:00:59
        4        |
    """
    minutes_df = report("minute_volume_local_times", events=events)
    assert minutes_df.count() == 1440
    expected = """
        utc_int   | eastern_current_offset | eastern_datetime | pacific_datetime | event_count
        171005394 | -5                     | 2024-03-10 01:59 | 2024-03-09 22:59 | 1
        171005400 | -4                     | 2024-03-10 03:00 | 2024-03-09 23:00 | 2
    """
    assert_rows(minutes_df.filter("event_count > 0"), expected)


def test_event_time_of_day(report):
    events = """
        event_id | ts
        1        | 2024-01-01 11:59:59.999999
        2        | 1969-12-31 12:00
        3        |
    """
    expected = """
        event_id | second_of_day | hhmmss   | hour | period_of_day
        1        | 43199         | 11:59:59 | 11   | AM
        2        | 43200         | 12:00:00 | 12   | PM
        3        |               |          |      |
    """
    assert_rows(report("event_time_of_day", events=events), expected)


def test_constraint_audit(report):
    systems = f"""
        source_system_id | system_version | is_production
        1                | {"é" * 16}     | true
        1                | {"e" * 17}     | true
                         |                |
                         |                | true
        2                |                | false
    """
    expected = """
        rule       | column_names     | row_count | violating_rows
        required   | source_system_id | 5         | 2
        required   | is_production    | 5         | 1
        max_length | system_version   | 5         | 1
        unique     | source_system_id | 5         | 4
    """
    audit_df = report("constraint_audit", source_system=systems)
    assert_rows(audit_df.filter("violating_rows > 0"), expected)


VERSIONS = """
    record_id | source_system_id | loaded_at  | posting_date | amount
    1         | 7                | 2024-09-01 | 2024-08-31   | 10
    1         | 7                | 2024-09-01 | 2024-08-31   | 10
    1         |                  | 2024-09-02 | 2024-09-01   | 12
    2         | 7                | 2024-09-01 | 2024-08-01   | 5
    2         | 7                | 2024-09-03 |              |
"""


def test_load_reconciliation(report):
    expected = """
        source_system_id | copied_rows | superseded_rows | copied_amount | current_amount
        7                | 1           | 2               | 10            | 0
                         | 0           | 0               | 0             | 12
    """
    assert_rows(report("load_reconciliation", stage_record=VERSIONS), expected)


def test_posting_restatements(report):
    expected = """
        fiscal_year | fiscal_month | first_records | current_records | first_amount | restated_by
        2024        | 12           | 2             | 0               | 15           | -15
        2025        | 1            | 0             | 1               | 0            | 12
    """
    assert_rows(report("posting_restatements", stage_record=VERSIONS), expected)


def test_epoch_unit_audit(report):
    values = (
        315532799,
        315532800,
        4102444799,
        4102444800,
        315532800000,
        4102444799999999,
        "",
    )
    table_text = "\n".join(
        ["record_id | modified_ms", *(f"1 | {value}" for value in values)]
    )
    expected = """
        likely_unit  | row_count | least_value      | greatest_value
        unclear      | 2         | 315532799        | 4102444800
        seconds      | 2         | 315532800        | 4102444799
        milliseconds | 1         | 315532800000     | 315532800000
        microseconds | 1         | 4102444799999999 | 4102444799999999
        missing      | 1         |                  |
    """
    assert_rows(report("epoch_unit_audit", stage_record=table_text), expected)


def test_calendar_fanout_audit(report):
    holiday_dates = (
        *["2020-01-01"] * 3,
        "2024-07-04",
        "2024-07-04 08:00",
        *["2019-12-31"] * 2,
    )
    postings = """
        posting_date | amount
        2020-01-01   | 5
        2020-01-01   |
        2024-07-04   | 7
        2019-12-31   | 9
    """
    expected = """
        posting_date | calendar_rows | extra_rows | extra_amount
        2020-01-01   | 3             | 4          | 10
    """
    holidays = "\n".join(["observed_date", *holiday_dates])
    assert_rows(
        report("calendar_fanout_audit", holiday=holidays, stage_record=postings),
        expected,
    )


def test_calendar_coverage_gaps(report):
    requests = """
        source_system_id | start_date | end_date   | fiscal_start_date
        1                | 2024-01-01 | 2024-01-31 | 2023-09-01
        1                | 2024-02-01 | 2024-02-10 | 2023-09-01
        1                | 2024-03-01 | 2024-03-31 | 2023-09-01
        2                | 2024-03-01 | 2024-01-01 | 2023-09-01
    """
    postings = """
        source_system_id | posting_date
        1                | 2023-12-31
        1                | 2024-01-01
        1                | 2024-02-10
        1                | 2024-02-11
        1                | 2024-02-29
        1                | 2024-02-29
        2                | 2024-02-01
                         | 2024-02-11
    """
    expected = """
        source_system_id | gap_start  | gap_end    | day_count | row_count
        1                |            | 2023-12-31 | 1         | 1
        1                | 2024-02-11 | 2024-02-29 | 2         | 3
        2                |            |            | 1         | 1
    """
    gaps_df = report(
        "calendar_coverage_gaps", calendar_request=requests, stage_record=postings
    )
    assert_rows(gaps_df, expected)


# August 2024 ends on a Saturday, and the following Monday is a holiday.
LABOR_DAY = "observed_date\n2024-09-02 09:00"
MONTH_END = """
    record_id | posting_date | loaded_at           | amount
    1         | 2024-08-30   | 2024-08-31 23:59:59 | 1
    2         | 2024-08-30   | 2024-09-03          | 2
    3         | 2024-08-31   | 2024-09-05 23:59:59 |
    4         | 2024-08-31   | 2024-09-06          | 8
    5         | 2024-09-02   | 2024-09-06          | 16
    6         |              | 2024-09-06          |
"""


def test_posting_completeness(report):
    expected = """
        fiscal_year | fiscal_month | days_to_close | amount_so_far | share_so_far
        2024        | 12           | 0             | 1             | 0.25
        2024        | 12           | 1             | 3             | 0.5
        2024        | 12           | 3             | 3             | 0.75
        2024        | 12           | 4             | 11            | 1
        2025        | 1            | 0             | 16            | 1
    """
    assert_rows(
        report("posting_completeness", holiday=LABOR_DAY, stage_record=MONTH_END),
        expected,
    )


def test_period_summary_of_rebuilt_fact_table(spark, landed):
    source_dir = landed(holiday=LABOR_DAY, stage_record=MONTH_END)
    warehouse = Warehouse(spark)
    warehouse.table(STAGE_RECORD).replace(read_table(spark, source_dir, STAGE_RECORD))
    holidays_df = read_table(spark, source_dir, HOLIDAY)
    rebuilt_table = facts.rebuild_with_periods(warehouse, STAGE_RECORD, holidays_df)
    expected = """
        fiscal_year | fiscal_quarter | is_business_day | row_count | last_record_id | total_amount
        2024        | 4              | true            | 2         | 2              | 3
        2024        | 4              | false           | 2         | 4              | 8
        2025        | 1              | false           | 1         | 5              | 16
                    |                |                 | 1         | 6              | 0
    """
    assert_rows(facts.summarise_by_period(rebuilt_table.read()), expected)


def test_routine_name_clashes(report):
    systems = """
        source_system_id | system_name
        0                | Solo
        1                | Solo
        2                | Field Desk
        3                | Field_Desk
        4                | Field Desk
        5                | field desk
        6                |
        7                |
    """
    expected = """
        system_count | name_count | first_system_id | last_system_id
        3            | 2          | 2               | 4
    """
    assert_rows(report("routine_name_clashes", source_system=systems), expected)


def test_zone_name_audit(report):
    timezone_names = """
        source_system_id | timezone_name
        1                | Pacific
        1                | Central
        1                | ' pacific '
        1                | ' '
        1                |
        1                | Alaska
                         | Eastern
                         |
    """
    expected = """
        source_system_id | problem  | suggested_zone | row_count
        1                | misspelt | Pacific        | 1
        1                | missing  | Central        | 2
        1                | unknown  |                | 1
                         | missing  |                | 1
    """
    assert_rows(report("zone_name_audit", stage_record=timezone_names), expected)


POSTINGS = """
    record_id | account_id | posting_date | amount
    1         | 1          | 2021-09-15   | 3
    2         | 1          | 2023-09-01   | -8
    3         | 1          | 2023-11-30   |
    4         | 2          | 2023-12-01   | 20
    5         |            | 2024-08-31   | 100
    6         | 2          | 2024-09-01   | -2
    7         | 2          | 2024-11-01   | 4
"""


def test_fiscal_year_to_date(report):
    expected = """
        posting_date | fiscal_year | fiscal_quarter | quarter_to_date | year_to_date
        2021-09-15   | 2022        | 1              | 3               | 3
        2023-09-01   | 2024        | 1              | -8              | -8
        2023-11-30   | 2024        | 1              | -8              | -8
        2023-12-01   | 2024        | 2              | 20              | 12
        2024-08-31   | 2024        | 4              | 100             | 112
        2024-09-01   | 2025        | 1              | -2              | -2
        2024-11-01   | 2025        | 1              | 2               | 2
    """
    assert_rows(report("fiscal_year_to_date", stage_record=POSTINGS), expected)


def test_fiscal_year_over_year(report):
    expected = """
        fiscal_year | fiscal_month | prior_amount | growth
        2022        | 1            |              |
        2024        | 1            |              |
        2024        | 3            |              |
        2024        | 4            |              |
        2024        | 12           |              |
        2025        | 1            | -8           | 0.75
        2025        | 3            | 0            |
    """
    assert_rows(report("fiscal_year_over_year", stage_record=POSTINGS), expected)


def test_fiscal_rollup(report):
    expected = """
        system_type | fiscal_year | fiscal_quarter | row_count | account_count | total_amount
        Unknown     |             |                | 7         | 2             | 117
        Unknown     | 2024        |                | 4         | 2             | 112
        Unknown     | 2024        | 1              | 2         | 1             | -8
        Unknown     | 2024        | 2              | 1         | 1             | 20
        Unknown     | 2024        | 4              | 1         | 0             | 100
    """
    rollup_df = report("fiscal_rollup", stage_record=POSTINGS).filter(
        "fiscal_month IS NULL"
    )
    assert_rows(rollup_df.filter("coalesce(fiscal_year, 2024) = 2024"), expected)


def test_top_records_break_ties_by_id_and_use_latest_version(report):
    tied_rows = (
        f"{record_id} | 2024-01-01 | 2024-01-01 | 5" for record_id in range(1, 13)
    )
    updates = "2 | 2024-01-02 | 2024-01-01 |", "12 | 2024-01-02 | 2024-01-01 | 6"
    table_text = "\n".join(
        ["record_id | loaded_at | posting_date | amount", *tied_rows, *updates]
    )
    ranked_df = report(
        "top_records_per_fiscal_quarter", stage_record=table_text
    ).orderBy("rank_no")
    assert [row.record_id for row in ranked_df.collect()] == [
        12,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


LOG = {
    "etl_batch": """
        batch_id | batch_start_date | batch_start_time
        a        | 2024-08-31       | 1000
        b        | 2024-09-01       | 0
        c        | 2024-09-01       | 0
        d        | 2024-09-02       | 0
    """,
    "etl_log_history": """
        log_id | batch_id | script_name | error_level | log_created_date | log_created_time
        1      |          | load        | 16          | 2024-08-31       | 999
        2      | a        | load        | 11          | 2024-08-31       | 1000
        2      | a        | load        | 11          | 2024-08-31       | 1000
        5      | b        | load        | 16          | 2024-09-01       | 0
        6      | z        | copy        | 16          | 2024-09-01       | 0
    """,
    "etl_log": """
        log_id | batch_id | script_name | error_level | log_created_date | log_created_time
        6      | z        | copy        | 16          | 2024-09-01       | 0
        7      | c        | load        | 0           | 2024-09-01       | 5
        9      | c        |             | 16          | 2024-09-02       | 0
        10     | c        |             | 17          | 2024-09-02       | 0
    """,
}

LOG_REPORTS = {
    "batch_error_summary": """
        batch_id | entry_count | error_count | script_count | max_error_level
        a        | 1           | 1           | 1            | 11
        b        | 1           | 1           | 1            | 16
        c        | 3           | 2           | 1            | 17
        d        | 0           | 0           | 0            |
    """,
    "log_batch_backfill": """
        log_id | running_batch_id | status
        1      |                  | missing
        2      | a                | agrees
        5      | c                | differs
        6      | c                | unknown
    """,
    "script_last_error": """
        script_name | log_id | batches_since | latest_batch_id
        load        | 5      | 1             | d
        copy        | 6      | 1             | d
                    | 10     | 0             | d
    """,
    "script_failure_streaks": """
        script_name | first_batch_id | last_batch_id | batch_count | error_count
        load        | a              | b             | 2           | 2
    """,
    "top_failing_scripts": """
        fiscal_year | fiscal_quarter | rank_no | script_name | error_count | day_count
        2024        | 4              | 1       | load        | 2           | 1
        2025        | 1              | 1       | copy        | 1           | 1
        2025        | 1              | 2       | load        | 1           | 1
    """,
}


@pytest.mark.parametrize("name", LOG_REPORTS)
def test_log_reports(report, name):
    assert_rows(report(name, **LOG), LOG_REPORTS[name])


def test_batch_load_counts(report):
    loads = """
        record_id | source_system_id | loaded_at
        1         | 1                | 2024-08-31 00:00:00.999999
        2         | 1                | 2024-09-01
        2         | 1                | 2024-09-01
        2         | 2                | 2024-09-01 12:00
        3         |                  | 2024-09-01 23:59:59
    """
    expected = """
        batch_id | row_count | record_count | system_count
                 | 1         | 1            | 1
        a        | 0         | 0            | 0
        b        | 0         | 0            | 0
        c        | 4         | 2            | 2
        d        | 0         | 0            | 0
    """
    assert_rows(report("batch_load_counts", stage_record=loads, **LOG), expected)
