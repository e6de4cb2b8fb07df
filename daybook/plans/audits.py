"""Data quality audits of landed data: constraint violations, unit mismatches and reconciliation."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import zones
from daybook.functions.clock import EPOCH, SECOND
from daybook.functions.fiscal import FISCAL
from daybook.functions.numbers import to_money, sum_money
from daybook.operators.calendars import (
    REPORTING_RANGE,
    CalendarRange,
    request_rejection_reason,
)
from daybook.operators.conform import count_constraint_violations
from daybook.operators.holidays import with_day_flags
from daybook.operators.keys import find_key_violations
from daybook.operators.periods import sum_outside_ranges
from daybook.operators.totals import sum_totals, aggregate_totals
from daybook.plans.inputs import read_postings
from daybook.sources.landing import read_table
from daybook.sources.tables import (
    CALENDAR_REQUEST,
    HOLIDAY,
    LINEITEM,
    LOAD_TABLES,
    STAGE_RECORD,
)

# Plausible range for last-modified timestamps. The bounds, as epoch offsets, differ by less than a
# factor of 1,000, so a value matches at most one unit.
PLAUSIBLE_EPOCH_SECONDS = tuple(
    (datetime(year, 1, 1) - EPOCH) // SECOND for year in (1980, 2100)
)
UNITS_PER_SECOND = {"seconds": 1, "milliseconds": 10**3, "microseconds": 10**6}


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate or null values of the order lines' declared key.

    Parquet does not enforce keys, and duplicates cause join fan-out. ``distinct_rows`` is 1 when a
    key's rows are exact duplicates, which can be dropped, and greater than 1 when they conflict.
    """
    return find_key_violations(read_table(spark, source_dir, LINEITEM), LINEITEM.key)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint, for every table in the load.

    Parquet does not enforce constraints, so this shows what a database would have rejected.
    """
    count_dfs = (
        count_constraint_violations(read_table(spark, source_dir, spec), spec)
        for spec in LOAD_TABLES
    )
    return reduce(DataFrame.union, count_dfs)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute control totals per source system, split into duplicate, superseded and current rows.

    Staged rows are scanned once and counted per version; the latest is flagged on that aggregate.
    """
    is_latest = F.col("loaded_at") == F.max("loaded_at").over(
        Window.partitionBy("record_id")
    )
    versions_df = (
        read_table(spark, source_dir, STAGE_RECORD)
        .groupBy(*STAGE_RECORD.key, "source_system_id", "amount")
        .agg(F.count("*").alias("staged"))
        .withColumn("current", is_latest.cast("int"))
        .withColumns(
            {"copied": F.col("staged") - 1, "superseded": 1 - F.col("current")}
        )
    )
    statuses = "staged", "copied", "superseded", "current"
    return versions_df.groupBy("source_system_id").agg(
        *(F.sum(status).alias(f"{status}_rows") for status in statuses),
        *(
            sum_money(F.col(status) * F.col("amount")).alias(f"{status}_amount")
            for status in statuses
        ),
    )


def posting_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare fiscal month totals between the first-loaded and latest versions of the records.

    A later version can change an amount or move it to another month after a report is published.
    """
    agg_fns = {"first": F.min_by, "last": F.max_by}
    version_structs = (
        F.struct(
            F.lit(version).alias("version"),
            agg_fn("posting_date", "loaded_at").alias("posting_date"),
            agg_fn("amount", "loaded_at").alias("amount"),
        )
        for version, agg_fn in agg_fns.items()
    )
    is_first = F.col("version") == "first"
    amount = F.col("amount")
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .groupBy("record_id")
        .agg(F.array(*version_structs).alias("versions"))
        .select(F.inline("versions"))
        .filter(F.isnotnull("posting_date"))
        .groupBy(FISCAL.year("posting_date"), FISCAL.month("posting_date"))
        .agg(
            F.count_if(is_first).alias("first_records"),
            F.count_if(~is_first).alias("current_records"),
            sum_money(F.when(is_first, amount)).alias("first_amount"),
            sum_money(F.when(~is_first, amount)).alias("current_amount"),
        )
        .withColumn("restated_by", F.col("current_amount") - F.col("first_amount"))
    )


def epoch_unit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the units of each source system's epoch values to find those not in milliseconds.

    The timestamp conversion always assumes milliseconds and never infers a unit. ``likely_unit`` is
    'missing' for null, and 'unclear' for a value outside the years 1980 to 2099 in every unit.
    """
    value, (lower, upper) = F.col("modified_ms"), PLAUSIBLE_EPOCH_SECONDS
    unit = F.when(value.isNull(), "missing")
    for unit_name, per_second in UNITS_PER_SECOND.items():
        unit = unit.when(
            (value >= lower * per_second) & (value < upper * per_second), unit_name
        )
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .groupBy("source_system_id", unit.otherwise("unclear").alias("likely_unit"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(value).alias("least_value"),
            F.max(value).alias("greatest_value"),
        )
    )


def calendar_fanout_audit(
    spark: SparkSession, source_dir: str, date_range: CalendarRange = REPORTING_RANGE
) -> DataFrame:
    """Report postings that would fan out in a join to the US-weeks date table.

    That table repeats a date for each holiday row timestamped at its midnight. Returns one row per
    duplicated date that has postings, with the extra rows and amount the join would add.
    """
    day = F.col("posting_date")
    fanout = F.col("calendar_rows")
    daily_df = aggregate_totals(
        read_postings(spark, source_dir).filter(date_range.holds(day)), day
    )
    holidays_df = read_table(spark, source_dir, HOLIDAY)
    return (
        with_day_flags(
            daily_df, day, holidays_df, midnight_only=True, row_per_holiday=True
        )
        .groupBy(*daily_df.columns)
        .agg(F.count("*").alias("calendar_rows"))
        .filter(fanout > 1)
        .withColumns(
            {
                "extra_rows": F.col("row_count") * (fanout - 1),
                "extra_amount": to_money(F.col("total_amount") * (fanout - 1)),
            }
        )
    )


def calendar_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report postings not covered by any of their source system's requested calendars.

    Reports built on those calendars silently drop these postings. Returns one row per system and
    coverage gap with postings; ``day_count`` is the number of days in the gap that have postings.
    A gap bound is null if there is no calendar on that side, so both are null for a system with no
    valid request. Postings without a system or a date are excluded.
    """
    system_col = "source_system_id"
    day = F.col("posting_date").alias("day")
    valid_requests_df = read_table(spark, source_dir, CALENDAR_REQUEST).filter(
        request_rejection_reason().isNull()
    )
    daily_df = aggregate_totals(
        read_postings(spark, source_dir).filter(F.isnotnull(system_col)),
        system_col,
        day,
    )
    return sum_outside_ranges(
        daily_df, valid_requests_df, [system_col], *sum_totals()
    ).select(
        system_col, "gap_start", "gap_end", "day_count", "row_count", "total_amount"
    )


def zone_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows whose time zone name prevents local time conversion, and suggest corrections.

    Rows are counted per system, ``problem`` and ``suggested_zone``. A 'misspelt' name matches a
    known zone except for case or surrounding spaces. A 'missing' name gets its system's most
    frequent zone, if any, with ties broken alphabetically. An 'unknown' name gets no suggestion.
    """
    raw_name = F.col("timezone_name")
    zone = F.col("zone")
    problem = F.col("problem")
    problem_expr = (
        F.when(raw_name == zone, "none")
        .when(zone.isNotNull(), "misspelt")
        .when(F.trim(raw_name) != "", "unknown")
        .otherwise("missing")
    )
    # Each system has at most ten groups, regardless of how many distinct names it sends.
    sort_key = F.when(problem == "none", F.struct(-F.col("row_count"), zone))
    most_frequent_zone = F.min(sort_key).over(Window.partitionBy("source_system_id"))[
        "zone"
    ]
    should_impute = (problem == "missing") & F.isnotnull("source_system_id")
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .withColumn("zone", zones.normalize_zone_name(raw_name))
        .groupBy("source_system_id", problem_expr.alias("problem"), zone)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "suggested_zone", F.when(should_impute, most_frequent_zone).otherwise(zone)
        )
        .filter(problem != "none")
        .select("source_system_id", problem, "suggested_zone", "row_count")
    )
