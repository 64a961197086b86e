"""Lenient date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """A date for text of the form yyyy-MM-dd that names a real day, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def weekday_name(day: Column) -> Column:
    """English full weekday name ('Monday' ...); NULL for a NULL date."""
    return F.date_format(day, "EEEE")


def weekday_order(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; negative and NULL become 0."""
    return F.coalesce(F.greatest(F.datediff(later, earlier), F.lit(0)), F.lit(0)).cast("int")
