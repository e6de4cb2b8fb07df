"""Test epoch conversions, time-of-day functions and the time dimension."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.jobs.calendars import time_table_build
from tests.support import records

EPOCH_EXAMPLES = {
    None: None,
    0: datetime(1970, 1, 1),
    999: datetime(1970, 1, 1),
    -999: datetime(1970, 1, 1),
    -1500: datetime(1969, 12, 31, 23, 59, 59),
    1_700_000_000_999: datetime(2023, 11, 14, 22, 13, 20),
    1_710_037_800_000: datetime(2024, 3, 10, 2, 30),
    2**31 * 1000: datetime(2038, 1, 19, 3, 14, 8),
    -6_847_804_800_999: datetime(1753, 1, 1),
    -6_847_804_801_000: None,
    253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59),
    253_402_300_800_000: None,
    2**63 - 1: None,
    -(2**63): None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_epoch_conversion_in_column_api_and_sql(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    clock.register_sql_functions(spark)
    epoch_df = spark.createDataFrame(
        [(value,) for value in EPOCH_EXAMPLES], "ms bigint"
    )
    for converted in clock.epoch_ms_to_datetime(epoch_df.ms), F.expr(
        "epoch_ms_to_datetime(ms)"
    ):
        rows = records(epoch_df.withColumn("at", converted))
        assert {row["ms"]: row["at"] for row in rows} == EPOCH_EXAMPLES


@pytest.mark.parametrize(
    "at",
    [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
    ],
)
@pytest.mark.parametrize("unit", [clock.MILLISECOND, clock.MINUTE, clock.HOUR])
def test_timestamps_are_floored_to_unit_even_before_epoch(spark, at, unit):
    epoch_units = clock.to_epoch_units(clock.timestamp_literal(at), unit)
    columns = {
        "start": clock.from_epoch_units(epoch_units, unit),
        "in_day": clock.units_since_midnight(clock.timestamp_literal(at), unit),
    }
    (row,) = records(spark.range(1).withColumns(columns))
    assert row["start"] == at - (at - clock.EPOCH) % unit
    assert row["in_day"] == (at - datetime(at.year, at.month, at.day)) // unit


def test_time_dimension_covers_every_second_in_order(spark, warehouse_dir):
    rows = records(time_table_build(spark, warehouse_dir).orderBy("second_of_day"))
    timestamps = [clock.EPOCH + timedelta(seconds=second) for second in range(86_400)]
    assert [tuple(row.values()) for row in rows] == [
        (i, f"{ts:%H:%M:%S}", f"{ts:%H:%M}", ts.hour, ts.minute, ts.second, f"{ts:%p}")
        for i, ts in enumerate(timestamps)
    ]
