"""Calendar fields derived from timestamps and month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_name(ts: Column) -> Column:
    """Full English day name, such as ``Saturday``."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday, false otherwise and for a missing time."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def month_name(month: Column) -> Column:
    """Full English month name of a month number, unpadded; null for a null or invalid month."""
    valid = month.between(1, 12)
    return F.when(valid, F.date_format(F.make_date(F.lit(2000), month.cast("int"), F.lit(1)), "MMMM"))


def quarter_label(month: Column) -> Column:
    """``Q1``–``Q3`` for months 1–9; anything else, a null month included, is ``Q4``."""
    return (
        F.when(month.isin(1, 2, 3), "Q1")
        .when(month.isin(4, 5, 6), "Q2")
        .when(month.isin(7, 8, 9), "Q3")
        .otherwise("Q4")
    )


def time_of_day(hour: Column) -> Column:
    """Label an hour: morning 6–11, afternoon 12–16, evening 17–20, night otherwise (null included)."""
    return (
        F.when(hour.between(6, 11), "Morning (6-12)")
        .when(hour.between(12, 16), "Afternoon (12-17)")
        .when(hour.between(17, 20), "Evening (17-21)")
        .otherwise("Night (21+)")
    )


def parse_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text of exactly ``pattern`` into a local timestamp; anything else gives null."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def parse_date(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse text of exactly ``pattern`` into a date; anything else gives null."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("date")
