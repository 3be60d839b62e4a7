"""Parsing of airport names, codes and distances from the flight tracking site."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    substring_index,
    try_element_at,
    when,
)

from ontime.functions.text import empty_to_null, trim, without

# Abbreviations of "international" to strip from stored names, in order of removal.
INTERNATIONAL_ABBREVIATIONS = ["Int'l", "Intl"]

KILOMETRES_PER_UNIT = {"公里": 1.0, "km": 1.0, "mi": 1.609344}


def clean_airport_name(name: Column | str) -> Column:
    """Normalize a name such as ``Narita Int'l`` to ``Narita``. Case-sensitive; inner spaces are preserved."""
    for abbreviation in INTERNATIONAL_ABBREVIATIONS:
        name = replace(name, lit(abbreviation))
    return trim(name)


def has_too_many_codes(codes: Column | str) -> Column:
    """Check whether the string has more than two slash-separated codes."""
    return regexp_count(codes, lit("/")) > 1


def split_airport_codes(codes: Column | str) -> tuple[Column, Column]:
    """Split ``(TPE / RCTP)`` into IATA and ICAO codes. A single code is used for both; more than two yield nulls."""
    cleaned = when(~has_too_many_codes(codes), without(codes, "()"))
    iata_code, icao_code = (
        empty_to_null(trim(substring_index(cleaned, "/", side))) for side in (1, -1)
    )
    return iata_code, icao_code


def distance_km(distance: Column | str) -> Column:
    """Convert a string such as ``1,701 mi`` to kilometres; null unless it is digits, a space and a known unit."""
    cleaned = without(trim(distance), ",")
    number = regexp_extract(cleaned, r"\A([0-9]+) [^ ]+\z", 1).try_cast("double")
    factors = create_map(
        *(lit(item) for pair in KILOMETRES_PER_UNIT.items() for item in pair)
    )
    return number * try_element_at(factors, substring_index(cleaned, " ", -1))
