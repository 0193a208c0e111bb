"""Date arithmetic of transfer pricing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_start(as_of: Column, period: Column, unit: Column) -> Column:
    """Start of an averaging window: ``as_of`` minus ``period`` units.

    D subtracts days; M subtracts calendar months and clamps the day to the
    end of the target month (2026-03-31 minus 1 M is 2026-02-28); Y
    subtracts years (2024-02-29 minus 1 Y is 2023-02-28); any other unit
    subtracts days.
    """
    return (F.when(unit == "M", F.add_months(as_of, -period))
            .when(unit == "Y", F.add_months(as_of, -period * 12))
            .otherwise(F.date_sub(as_of, period)))


def days_in_month(d: Column) -> Column:
    """Number of days of the calendar month of ``d``."""
    return F.dayofmonth(F.last_day(d))


def days_in_year(d: Column) -> Column:
    """Number of days (365 or 366) of the calendar year of ``d``."""
    year = F.year(d)
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))


def month_fraction(d: Column) -> Column:
    """Days of ``d``'s month over days of its year, as a double."""
    return days_in_month(d).cast("double") / days_in_year(d).cast("double")
