"""Tests that check daylight saving time (DST) rules and the minute table against IANA data."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from daybook.functions import zones
from daybook.functions.clock import HOUR, add_hours, timestamp_literal
from daybook.jobs.calendars import minute_table_build
from daybook.operators.local_time import MINUTE_TABLE, build_minute_table
from daybook.operators.spines import build_time_spine
from tests.support import records


def build_hour_spine(spark, first_year, last_year):
    return build_time_spine(
        spark, date(first_year, 1, 1), date(last_year, 12, 31), HOUR
    )


def count_civil_time_mismatches(spark, zone, first_year, last_year):
    utc = F.col("utc_datetime")
    local_by_rule = zones.utc_to_local_by_rule(utc, zones.DAYLIGHT_OFFSETS[zone])
    local_by_iana = zones.utc_to_local_by_iana(utc, F.lit(zone))
    mismatches_df = build_hour_spine(spark, first_year, last_year).filter(
        local_by_rule != local_by_iana
    )
    return dict(mismatches_df.groupBy(F.year(utc)).count().collect())


@pytest.mark.parametrize("zone", zones.DAYLIGHT_OFFSETS)
def test_dst_rule_matches_iana_from_2007(spark, zone):
    assert count_civil_time_mismatches(spark, zone, 2007, 2060) == {}


def test_pre_2007_rule_starts_dst_one_week_early_in_some_years(spark):
    years = (1987, 1991, 1992, 1996, 1997, 1998, 2002, 2003)
    assert count_civil_time_mismatches(spark, "Central", 1987, 2006) == dict.fromkeys(
        years, 7 * 24
    )


def test_offset_is_null_before_1966_or_for_unknown_zone(spark):
    cutoff = datetime(1966, 1, 1)
    offsets = [
        zones.current_offset(timestamp_literal(utc), zones.daylight_offset(F.lit(zone)))
        for utc, zone in [
            (cutoff, "Eastern"),
            (cutoff - HOUR, "Eastern"),
            (cutoff, "eastern"),
        ]
    ]
    assert tuple(spark.range(1).select(*offsets).first()) == (-5, None, None)


@pytest.mark.parametrize("zone", zones.DAYLIGHT_OFFSETS.values())
def test_candidate_offsets_recover_original_utc_timestamp(spark, zone):
    utc, local = F.col("utc_datetime"), F.col("local")
    candidates = [
        add_hours(local, -offset) for offset in zones.candidate_utc_offsets(local, zone)
    ]
    candidates_df = (
        build_hour_spine(spark, 2023, 2024)
        .withColumn("local", zones.utc_to_local_by_rule(utc, zone))
        .select(utc, F.array_compact(F.array(*candidates)).alias("instants"))
    )
    counts_df = candidates_df.groupBy(
        F.array_contains("instants", utc), F.size("instants")
    ).count()
    assert set(counts_df.collect()) == {(True, 1, 731 * 24 - 4), (True, 2, 4)}


@pytest.mark.parametrize(
    "day", [date(2024, 3, 10), date(2024, 11, 3), date(2038, 1, 19)]
)
def test_minute_table_handles_dst_transitions_and_2038_overflow(
    spark, warehouse_dir, day
):
    minutes_df = minute_table_build(spark, warehouse_dir, day, day)
    rows = records(minutes_df.orderBy("utc_datetime"))
    assert minutes_df.columns == MINUTE_TABLE.columns
    assert len(rows) == 24 * 60
    for minute, row in enumerate(rows):
        utc = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            minutes=minute
        )
        expected = {
            "utc_datetime": utc.replace(tzinfo=None),
            "utc_int": utc.timestamp() // 10,
            "utc_year": day.year,
            "minute": utc.minute,
        }
        for zone, daylight_offset in zones.DAYLIGHT_OFFSETS.items():
            local = utc.astimezone(ZoneInfo(zones.IANA_ZONES[zone]))
            expected[f"{zone.lower()}_timezone_offset"] = daylight_offset
            expected[f"{zone.lower()}_current_offset"] = local.utcoffset() // HOUR
            expected[f"{zone.lower()}_datetime"] = local.replace(tzinfo=None)
        assert row == expected


def test_full_minute_table_covers_every_minute_of_18_years(spark):
    minutes_df = build_minute_table(spark, date(2010, 1, 1), date(2027, 12, 31))
    key_stats_df = minutes_df.agg(
        F.count("*"), (F.max("utc_int") - F.min("utc_int")) / 6 + 1
    )
    assert tuple(key_stats_df.first()) == (9_466_560, 9_466_560)
