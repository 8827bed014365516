"""Parse numbers and dates from dirty strings. Invalid input raises only in strict mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    translate,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallyfit.functions.columns import ColumnLike, column, finite

# Stricter than Spark's cast, which also accepts padding, 'NaN', 'Infinity', '1d' and hex floats.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")
SECONDS_PER_DAY = 86_400


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal number with optional sign and exponent, or return null if invalid."""
    text = column(text)
    return when(text.rlike(DECIMAL_NUMBER), finite(text.try_cast("double")))


def parse_percent(text: ColumnLike, default: float = 0.0) -> Column:
    """Parse a percentage such as ``'95%'`` as 95. Null or invalid input returns ``default``."""
    return coalesce(parse_amount(text, "%"), lit(default))


def parse_amount(text: ColumnLike, chars_to_remove: str = "£-,") -> Column:
    """Remove ``chars_to_remove``, trim spaces and parse a number, or return null if invalid."""
    return parse_number(trim(translate(column(text), chars_to_remove, "")))


def parse_count(text: ColumnLike, default: int = 0) -> Column:
    """Parse an integer containing only digits and commas. Any other input returns ``default``."""
    digits = translate(column(text), ",", "")
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint")).otherwise(
        default
    )


def parse_datetime(
    text: ColumnLike, formats: Sequence[str] = DATE_FORMATS, strict: bool = False
) -> Column:
    """Parse a UTC timestamp with the first matching numeric format, ignoring the session time zone.

    If no format matches, return null, or fail the query when ``strict`` is set.
    """
    text = column(text)
    utc_text = concat(text, lit("Z"))
    candidates = [
        when(
            text.rlike(_date_format_regex(fmt)),
            try_to_timestamp(utc_text, lit(fmt + "X")),
        )
        for fmt in formats
    ]
    if strict:
        error_message = concat(lit("not a date: "), text)
        candidates.append(when(text.isNotNull(), raise_error(error_message)))
    return coalesce(*candidates)


def _date_format_regex(fmt: str) -> str:
    """Convert a date format to a regex, since a regex check is cheaper than a failed parse."""

    def field_regex(field: re.Match[str]) -> str:
        if field[0] == "yyyy":
            return "(?!0000)[0-9]{4}"
        return "[0-9]{1,2}" if len(field[0]) == 1 else f"[0-9]{{{len(field[0])}}}"

    return (
        r"\A"
        + re.sub(r"y+|M+|d+|H+|m+|s+", field_regex, re.escape(fmt.replace("'", "")))
        + r"\z"
    )


def tenure_years(start_time: ColumnLike, anchor_seconds: int | None) -> Column:
    """Return the whole days from ``start_time`` to a fixed Unix time, divided by 365."""
    elapsed_seconds = lit(anchor_seconds).cast("bigint") - unix_seconds(
        column(start_time)
    )
    return floor(elapsed_seconds / SECONDS_PER_DAY) / 365.0


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(column(timestamp)) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
