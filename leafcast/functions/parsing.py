"""Strict parsers for raw input strings. Malformed values become null instead of raising."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_POINT_PATTERN = rf"\APOINT \(({_NUMBER_PATTERN}) ({_NUMBER_PATTERN})\)\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal number. Padding, exponents, decimal commas, 'nan' and 'inf' yield null."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def to_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_wkt_point(text: Column) -> dict[str, Column]:
    """Parse a WKT ``POINT (lon lat)`` into ``lon`` and ``lat``; both are null for other formats."""
    return {
        "lon": regexp_extract(text, _POINT_PATTERN, 1).try_cast("double"),
        "lat": regexp_extract(text, _POINT_PATTERN, 2).try_cast("double"),
    }


def format_wkt_point(lon: Column, lat: Column) -> Column:
    """Format coordinates as a WKT ``POINT (lon lat)`` at full precision."""
    return concat(lit("POINT ("), lon, lit(" "), lat, lit(")"))


def _lowercase_letters(text: Column, letters: str) -> Column:
    """Lowercase only the given letters, which is far cheaper than full Unicode case mapping."""
    return translate(text, "".join(letter.upper()[0] for letter in letters), letters)


def equals_ignore_case(text: Column, target: str) -> Column:
    """Compare ``text`` to ``target``, ignoring case but not padding or Unicode normalization form.

    All case variants sort between two bounds, so a range predicate can be pushed down to Parquet.
    """
    letters = "".join(sorted(set(target.lower())))
    case_pairs = [(letter, letter.upper()[0]) for letter in target.lower()]
    low, high = ("".join(map(bound_fn, case_pairs)) for bound_fn in (min, max))
    return text.between(low, high) & (
        _lowercase_letters(text, letters) == target.lower()
    )


def to_partition_name(text: Column) -> Column:
    """Convert ``text`` to a short ASCII slug that is a valid partition name on any file system."""
    normalized = translate(
        _lowercase_letters(text, f"{ascii_lowercase}åäöé"), "åäöé", "aaoe"
    )
    slug = regexp_replace(normalized, "[^a-z0-9]", "")
    return when(length(slug).between(1, 64), slug).otherwise("other")
