"""Row-quality flags: bad rows are marked, never dropped."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG = "is_quarantined"


def quarantine_sql(required: Iterable[str], null_words: dict[str, Iterable[str]] | None = None) -> str:
    """SQL: true when a required column is NULL or holds a sentinel word (compared case-insensitively).

    The result is never NULL: a NULL comparison counts as "not a sentinel".
    """
    tests = [f"`{c}` IS NULL" for c in required]
    for column, words in (null_words or {}).items():
        listed = ", ".join("'" + w.lower().replace("'", "''") + "'" for w in words)
        tests.append(f"coalesce(lower(`{column}`) IN ({listed}), FALSE)")
    if not tests:
        return "FALSE"
    return f"coalesce({' OR '.join(tests)}, FALSE)"


def quarantine_condition(required: Iterable[str], null_words: dict[str, Iterable[str]] | None = None) -> Column:
    """Column form of :func:`quarantine_sql`."""
    return F.expr(quarantine_sql(required, null_words))


def quarantine_flag(
    df: DataFrame,
    required: Iterable[str],
    null_words: dict[str, Iterable[str]] | None = None,
    flag: str = FLAG,
) -> DataFrame:
    """Add a never-NULL boolean ``flag`` column marking rows that fail the rule."""
    return df.withColumn(flag, quarantine_condition(required, null_words))


def current_clean_rows(df: DataFrame, current: str | None = "is_current", flag: str | None = FLAG) -> DataFrame:
    """Rows that are current and not quarantined, using whichever flags the table has."""
    tests = ["TRUE"]
    if current and current in df.columns:
        tests.append(f"`{current}`")
    if flag and flag in df.columns:
        tests.append(f"NOT `{flag}`")
    return df.where(" AND ".join(tests))
