"""Business-day and working-time arithmetic for dates in any year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import SECOND, units_since_midnight
from daybook.functions.dates import is_weekday, weekday_number, weekday_number_to_date

# Working hours are 09:00 (inclusive) to 17:00 (exclusive) local time.
OPENING_SECOND = 9 * 3600
WORKING_SECONDS = 8 * 3600

_NUMBER = "_number"
_PASSED = "_steps_passed"
_LAST_PASSED = "_last_step_passed"


class _RankLookup:
    """A lookup table for an integer's rank: the number of steps at or below it.

    Built from a single row with the sorted integer array ``steps``. For steps 3 and 6 it holds::

        lookup key     3  4  5  6
        rank           1  1  1  2

    Values above the last step are clamped to the last key, and values below the first have no
    match and get rank 0. This turns a range join into an equi-join.
    """

    def __init__(self, steps: DataFrame):
        def expand_step(step: Column, index: Column) -> Column:
            next_step = F.coalesce(F.get("steps", index + 1), step + 1)
            return F.when(next_step > step, F.sequence(step, next_step - 1))

        self._last_step = steps.select(F.array_max("steps")).scalar()
        self._places = steps.select(
            F.posexplode(F.transform("steps", expand_step))
        ).select(
            F.explode("col").alias("_place"),
            (F.col("pos") + 1).alias(_PASSED),
            F.get("col", 0).alias(_LAST_PASSED),
        )

    def look_up(
        self, df: DataFrame, number: Column, output_col: str, result: Column
    ) -> DataFrame:
        """Add ``result``, which may use the number, its rank and the last step at or below it."""
        lookup_key = F.least(_NUMBER, self._last_step)
        return (
            df.withColumn(_NUMBER, number)
            .join(F.broadcast(self._places), lookup_key == F.col("_place"), "left")
            .fillna({_PASSED: 0})
            .select(*df.columns, result.alias(output_col))
        )


class BusinessCalendar:
    """A calendar of business days: Monday to Friday, excluding observed holidays.

    Each business day has an ordinal: its weekday number minus the weekday holidays up to that day.
    Counting business days is then a subtraction of ordinals, and a due date is the day with a given
    ordinal. Both use broadcast lookups, so rows are neither shuffled nor exploded over the days
    they span. The lookup tables have at most one row per weekday between the first and last
    holiday, so their size is bounded by the calendar.
    """

    def __init__(self, holidays: DataFrame):
        day = F.to_date("observed_date")
        self._closed = holidays.filter(is_weekday(day)).agg(
            F.sort_array(F.collect_set(weekday_number(day))).alias("steps")
        )
        self._holidays = _RankLookup(self._closed)

    def with_number(self, df: DataFrame, day: Column, output_col: str) -> DataFrame:
        """Add the ordinal of the last business day on or before ``day``."""
        ordinal = F.col(_NUMBER) - F.col(_PASSED)
        return self._holidays.look_up(df, weekday_number(day), output_col, ordinal)

    def with_day_after(
        self, df: DataFrame, day: Column, days: int, output_col: str
    ) -> DataFrame:
        """Add the date ``days`` business days after ``day``, excluding ``day`` itself.

        If ``days`` is 0, this is the last business day on or before ``day``.
        """
        # The first business day after holiday i (zero-based) has ordinal: its weekday number - i,
        # using the weekday number of the holiday.
        next_ordinals = F.transform("steps", lambda step, i: step - i).alias("steps")
        target_date = weekday_number_to_date(F.col(_NUMBER) + F.col(_PASSED))
        return (
            _RankLookup(self._closed.select(next_ordinals))
            .look_up(
                self.with_number(df, day, "_start"),
                F.col("_start") + days,
                output_col,
                target_date,
            )
            .drop("_start")
        )

    def with_rolled_forward(
        self, df: DataFrame, day: Column, output_col: str
    ) -> DataFrame:
        """Add the first business day on or after ``day``."""
        return self.with_day_after(df, F.date_sub(day, 1), 1, output_col)

    def with_days_between(
        self, df: DataFrame, start: Column, end: Column, output_col: str
    ) -> DataFrame:
        """Add the signed business-day count from ``start`` (exclusive) to ``end`` (inclusive)."""
        with_ordinals = self.with_number(
            self.with_number(df, start, "_start"), end, "_end"
        )
        days = (F.col("_end") - F.col("_start")).cast("int")
        return with_ordinals.withColumn(output_col, days).drop("_start", "_end")

    def with_working_seconds(
        self, df: DataFrame, start: Column, end: Column, output_col: str
    ) -> DataFrame:
        """Add the working time between two local wall-clock times, in whole seconds."""
        with_totals = self._with_work_clock(
            self._with_work_clock(df, start, "_start"), end, "_end"
        )
        return with_totals.withColumn(output_col, F.col("_end") - F.col("_start")).drop(
            "_start", "_end"
        )

    def _with_work_clock(
        self, df: DataFrame, local_ts: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative working seconds up to ``local_ts``."""
        day = F.col("_today")
        second = F.col("_second")
        number = F.col(_NUMBER)
        is_business_day = is_weekday(day) & ~number.eqNullSafe(F.col(_LAST_PASSED))
        until_closing = OPENING_SECOND + WORKING_SECONDS - second
        remaining_seconds = F.least(
            F.greatest(until_closing, F.lit(0)), F.lit(WORKING_SECONDS)
        )
        end_of_day_total = (number - F.col(_PASSED)) * WORKING_SECONDS
        total = end_of_day_total - F.when(is_business_day, remaining_seconds).otherwise(
            0
        )
        temp_cols = {
            "_today": F.to_date(local_ts),
            "_second": units_since_midnight(local_ts, SECOND),
        }
        df = self._holidays.look_up(
            df.withColumns(temp_cols), weekday_number(day), output_col, total
        )
        return df.drop(*temp_cols)
