"""Fiscal periods, computed as the calendar periods of a date shifted forward."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.dates import month_number, months_crossed

ShiftUnit = Literal["months", "days"]


@dataclass(frozen=True, eq=False)
class FiscalCalendar:
    """A fiscal calendar defined by a forward shift from calendar dates.

    Shifting by months aligns fiscal months with calendar months and clamps to month end, so
    29 to 31 October 2022 all map to 28 February 2023. Shifting by days never duplicates a fiscal
    date, but fiscal months may start mid-month. Pass the shift as a column to use a different
    calendar for each row.
    """

    shift: int | Column
    unit: ShiftUnit = "months"

    @classmethod
    def between(
        cls,
        fiscal_start: date | Column,
        start: date | Column,
        unit: ShiftUnit = "months",
    ) -> FiscalCalendar:
        """Create a calendar whose shift is the offset from ``fiscal_start`` to ``start``."""
        fiscal_start = F.lit(fiscal_start)
        start = F.lit(start)
        if unit == "months":
            return cls(months_crossed(fiscal_start, start), unit)
        return cls(F.datediff(start, fiscal_start), unit)

    def shifted(self, day: Column | str) -> Column:
        """Return the date whose calendar attributes are the fiscal attributes of ``day``."""
        return self._move(day, self.shift)

    def year(self, day: Column | str) -> Column:
        """Return the ``fiscal_year`` column."""
        return F.year(self.shifted(day)).alias("fiscal_year")

    def quarter(self, day: Column | str) -> Column:
        """Return the ``fiscal_quarter`` column (1 to 4)."""
        return F.quarter(self.shifted(day)).alias("fiscal_quarter")

    def month(self, day: Column | str) -> Column:
        """Return the ``fiscal_month`` column (1 to 12)."""
        return F.month(self.shifted(day)).alias("fiscal_month")

    def month_number(self, day: Column | str) -> Column:
        """Return the ``month_number`` column: fiscal months since the start of fiscal year 0."""
        return month_number(self.shifted(day)).alias("month_number")

    def year_start(self, day: Column | str) -> Column:
        """Return the calendar start date of the fiscal year containing ``day``."""
        return self._move(F.trunc(self.shifted(day), "year"), -self.shift)

    def _move(self, day: Column | str, offset: int | Column) -> Column:
        return (
            F.add_months(day, offset)
            if self.unit == "months"
            else F.date_add(day, offset)
        )


# The company's fiscal year starts on 1 September and is named for the year in which it ends.
FISCAL = FiscalCalendar(4, "months")

# The same fiscal year start as a day shift: 122 days from 1 September to 1 January.
FISCAL_BY_DAYS = FiscalCalendar(122, "days")
