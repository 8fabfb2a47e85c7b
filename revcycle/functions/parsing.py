"""Parsing of text fields and time-zone independent date handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Parsed money texts are held exactly; 28 digits with 6 places.
PARSED_NUMBER = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date_sql(text: str) -> str:
    """SQL form of :func:`parse_iso_date` for a column name or expression."""
    return f"CASE WHEN {text} RLIKE '{ISO_DATE_PATTERN}' THEN try_to_date({text}, 'yyyy-MM-dd') END"


def utc_midnight_sql(d: str) -> str:
    return f"timestamp_seconds(CAST(unix_date({d}) AS bigint) * 86400)"


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL for any other form or an impossible date."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_plain_number(c: str | Column) -> Column:
    """An optional minus, digits and an optional fraction as an exact decimal; else NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(PARSED_NUMBER))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """A date as the timestamp of its UTC midnight, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))
