"""Strict date parsing and calendar arithmetic that do not depend on the session's settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    trunc,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_date(text: Column) -> Column:
    """A real date written exactly yyyy-MM-dd, else null."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def date_from_number(number: Column) -> Column:
    """A real date given as the eight-digit number yyyyMMdd, else null. Arithmetic is much faster than parsing."""
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    # Counting on from New Year never fails, and an impossible date spills into another month or day.
    reached = date_add(add_months(make_date(year, lit(1), lit(1)), month - 1), day - 1)
    return when(
        year.between(1000, 9999) & month.between(1, 12) & (dayofmonth(reached) == day),
        reached,
    )


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def month_number(day: Column) -> Column:
    """Counts calendar months, so that subtracting two gives the months between them."""
    return F.year(day) * 12 + F.month(day)


def iso_weekday(day: Column) -> Column:
    """Monday is 1 and Sunday 7."""
    return weekday(day) + 1


def business_date(instant: Column, time_zone: str) -> Column:
    """The calendar date of an instant in a time zone. A cast to date would apply the session's zone too."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, time_zone))
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))
