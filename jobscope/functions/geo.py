"""Postal code, city and country from a free-text location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standalone run of 4 or 5 digits: no letter, digit or underscore next to it.
POSTAL_CODE_PATTERN = r"(?<![\p{L}\p{N}_])([0-9]{4,5})(?![\p{L}\p{N}_])"


def extract_postal_code(location: Column) -> Column:
    """First standalone 4- or 5-digit run, leading zeros kept; else NULL."""
    return F.nullif(F.regexp_extract(location, POSTAL_CODE_PATTERN, 1), F.lit(""))


def clean_city(location: Column) -> Column:
    """The location with every standalone 4- or 5-digit run removed, trimmed."""
    return F.trim(F.regexp_replace(location, POSTAL_CODE_PATTERN, ""))


def infer_country(postal_code: Column) -> Column:
    """Country from the shape of the postal code.

    Five digits are German; four digits starting 1 to 7 are Austrian and any
    other four digits Swiss. The two four-digit systems overlap, so Bern
    (3011) reads as Austrian and Graz (8010) as Swiss. No code is German.
    """
    n = F.length(postal_code)
    return (F.when(n == 5, F.lit("Deutschland"))
             .when((n == 4) & F.substring(postal_code, 1, 1).isin("1", "2", "3", "4", "5", "6", "7"),
                   F.lit("Österreich"))
             .when(n == 4, F.lit("Schweiz"))
             .otherwise(F.lit("Deutschland")))
