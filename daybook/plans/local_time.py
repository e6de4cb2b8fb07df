"""US local time conversions and audits of the daylight saving time (DST) rule.

The covered years run from 2010 through the year after ``run_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import clock, zones
from daybook.operators import local_time
from daybook.operators.calendars import RUN_YEAR
from daybook.operators.holidays import with_day_flags
from daybook.operators.totals import sum_totals, sum_row_count_if, aggregate_totals
from daybook.plans.inputs import local_opening, read_convertible_openings
from daybook.sources.landing import read_table
from daybook.sources.tables import HOLIDAY, STAGE_RECORD


def _aggregate_hourly_openings(records: DataFrame, *keys: str) -> DataFrame:
    """Aggregate openings by UTC hour, with the start of the hour as ``opened_utc``.

    US offsets change only on the hour, so all rows in an hour share the same offset. Time zone
    conversion can then run once per hour instead of once per record and zone.
    """
    hour = clock.to_epoch_units(F.col("opened_utc"), clock.HOUR).alias("hour")
    hourly = aggregate_totals(records.filter(F.isnotnull("opened_utc")), hour, *keys)
    return hourly.withColumn(
        "opened_utc", clock.from_epoch_units(F.col("hour"), clock.HOUR)
    )


def daylight_rules_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return DST transitions and daylight/standard opening counts per observed year and zone.

    Every opening is counted in all four zones, regardless of its own zone. DST runs from
    ``start_utc`` (inclusive) to ``end_utc`` (exclusive). Years before 1966 have no rule, so their
    transitions are null and their counts are 0.
    """
    opened = F.col("opened_utc")
    year = F.year("opened_utc")
    hourly = _aggregate_hourly_openings(read_table(spark, source_dir, STAGE_RECORD))
    is_dst = (opened >= F.col("start_utc")) & (opened < F.col("end_utc"))
    return (
        local_time.explode_dst_rules(hourly, year)
        .groupBy(
            year.alias("utc_year"),
            "zone_name",
            "timezone_offset",
            "start_utc",
            "end_utc",
        )
        .agg(
            sum_row_count_if(is_dst).alias("daylight_rows"),
            sum_row_count_if(~is_dst).alias("standard_rows"),
        )
    )


def records_local_time_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each staged row's opening time to all four zones using the DST rule.

    This lets offices in different zones share one table. Each zone gets its effective UTC offset
    and local time; both are null before 1966. No join or shuffle is needed.
    """
    records = read_table(spark, source_dir, STAGE_RECORD).select(
        "record_id", "opened_utc"
    )
    return local_time.with_all_local_times(records, F.col("opened_utc"))


def zone_day_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate openings by zone and local date, identifying 23- and 25-hour days.

    This explains why offices get different daily figures from the same rows. Every opening from
    1966 on is counted once in each zone, so all four zones have the same grand totals.
    """
    hourly = _aggregate_hourly_openings(read_table(spark, source_dir, STAGE_RECORD))
    local_ts = zones.utc_to_local_by_rule(F.col("opened_utc"), F.col("timezone_offset"))
    hours_in_day = zones.hours_in_day(F.col("local_date")).alias("hours_in_day")
    return (
        local_time.explode_zones(hourly)
        .groupBy("zone_name", F.to_date(local_ts).alias("local_date"))
        .agg(*sum_totals())
        .filter(F.isnotnull("local_date"))
        .select("zone_name", "local_date", hours_in_day, "row_count", "total_amount")
    )


def minute_table_lookup(
    spark: SparkSession, source_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return each staged row's minute table entry, with the local minute in the row's own zone.

    The entry is computed with the expressions that build the table, which is equivalent to joining
    its 9.5 million rows but avoids shuffling the fact table. Openings outside the table's years
    have no entry, and the local columns are null unless the zone name exactly matches a known zone.
    """
    opened = F.col("opened_utc")
    minute = F.col("utc_datetime")
    offset = F.col("timezone_offset")
    truncated = clock.from_epoch_units(
        clock.to_epoch_units(opened, clock.MINUTE), clock.MINUTE
    )
    record_offset = F.when(
        minute.isNotNull(), zones.daylight_offset(F.col("timezone_name"))
    )
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .withColumn(
            "utc_datetime", F.when(local_time.is_covered(opened, run_year), truncated)
        )
        .select("record_id", "timezone_name", minute)
        .withColumns(
            {"utc_int": local_time.utc_int(minute), "timezone_offset": record_offset}
        )
        .withColumn("current_offset", zones.current_offset(minute, offset))
        .withColumn("local_datetime", clock.add_hours(minute, F.col("current_offset")))
    )


def local_time_to_utc(
    spark: SparkSession, source_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Convert planned visits from local time to UTC, flagging DST gaps and overlaps.

    A time in the fall-back overlap is 'ambiguous' and maps to two UTC timestamps. It is 'skipped'
    in the spring-forward gap, and 'unknown' for an unsupported zone or outside the covered years;
    both yield null timestamps. All other times are 'unique'. Rows without a visit are excluded.
    """
    visit = F.col("visit_local")
    zone_name = F.col("timezone_name")
    zone = F.col("zone")
    daylight = F.col("daylight")
    standard = F.col("standard")
    known_offset = F.when(
        local_time.is_covered(visit, run_year), zones.daylight_offset(zone_name)
    )
    status = (
        F.when(zone.isNull(), "unknown")
        .when(daylight.isNull() & standard.isNull(), "skipped")
        .when(daylight.isNull() | standard.isNull(), "unique")
        .otherwise("ambiguous")
    )
    return (
        read_table(spark, source_dir, STAGE_RECORD)
        .filter(visit.isNotNull())
        .withColumn("zone", known_offset)
        .withColumns(
            dict(
                zip(("daylight", "standard"), zones.candidate_utc_offsets(visit, zone))
            )
        )
        .select(
            "record_id",
            zone_name,
            visit,
            status.alias("status"),
            clock.add_hours(visit, -F.coalesce(daylight, standard)).alias(
                "earliest_utc"
            ),
            clock.add_hours(visit, -F.coalesce(standard, daylight)).alias("latest_utc"),
        )
    )


def daylight_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count openings where the DST rule and IANA time disagree, per zone and year from 1970.

    The rule is exact from 2007 on and approximate before that, so this measures its accuracy for
    older records. The reference is the IANA time zone database bundled with Java.
    ``wrong_date_rows`` counts the mismatches that also change the local date.
    """
    opened = F.col("opened_utc")
    zone_name = F.col("timezone_name")
    records = read_table(spark, source_dir, STAGE_RECORD).filter(
        (opened >= clock.timestamp_literal(clock.EPOCH))
        & zone_name.isin(*zones.DAYLIGHT_OFFSETS)
    )
    rule_ts = zones.utc_to_local_by_rule(opened, zones.daylight_offset(zone_name))
    iana_ts = zones.utc_to_local_by_iana(opened, zone_name)
    return (
        _aggregate_hourly_openings(records, "timezone_name")
        .groupBy(zone_name, F.year(opened).alias("utc_year"))
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_row_count_if(rule_ts != iana_ts).alias("wrong_offset_rows"),
            sum_row_count_if(F.to_date(rule_ts) != F.to_date(iana_ts)).alias(
                "wrong_date_rows"
            ),
        )
    )


def local_hour_profile(
    spark: SparkSession, source_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Count openings by zone and local hour, for business and non-business days.

    Each row is counted in its own zone, and its local date determines the day type. All 192
    combinations are returned. ``share`` is the hour's fraction of its zone and day type's total.
    """
    local_ts = F.col("local_datetime")
    keys = ["timezone_name", "is_business_day", "local_hour"]
    openings = read_convertible_openings(spark, source_dir, run_year)
    hourly = _aggregate_hourly_openings(openings, "timezone_name")
    hourly = hourly.withColumn("local_datetime", local_opening(run_year))
    counts = (
        with_day_flags(
            hourly, F.to_date(local_ts), read_table(spark, source_dir, HOLIDAY)
        )
        .withColumn("local_hour", F.hour(local_ts))
        .select(*keys, "row_count")
    )
    spine = (
        spark.range(24, numPartitions=1)
        .select(
            F.col("id").cast("int").alias("local_hour"), F.lit(0).alias("row_count")
        )
        .withColumn("timezone_name", F.explode(F.lit(list(zones.DAYLIGHT_OFFSETS))))
        .withColumn("is_business_day", F.explode(F.lit([True, False])))
    )
    # Use a union: a join would make Spark convert every record just to null-check its local hour.
    filled = (
        counts.unionByName(spine)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
    )
    group_total = F.sum("row_count").over(
        Window.partitionBy("timezone_name", "is_business_day")
    )
    return filled.select(
        *keys,
        clock.period_of_day(F.col("local_hour")).alias("period_of_day"),
        "row_count",
        F.try_divide("row_count", group_total).alias("share"),
    )
