"""Surrogate keys that keep ids of different hospitals apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider ids in the provider masters carry a hospital prefix; billing lines
# carry the bare id.  Hospital A's lines get the first prefix, any other
# source (an unknown or missing one included) the second.
PRIMARY_SOURCE = "hos-a"
PRIMARY_PREFIX = "H1-"
OTHER_PREFIX = "H2-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_scoped_key(id_col: str | Column, source_col: str | Column = "datasource") -> Column:
    """``<id>-<source>``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(_col(id_col), F.lit("-"), _col(source_col))


def source_prefixed_key(
    id_col: str | Column,
    source_col: str | Column = "datasource",
    primary_source: str = PRIMARY_SOURCE,
    primary_prefix: str = PRIMARY_PREFIX,
    other_prefix: str = OTHER_PREFIX,
) -> Column:
    """Prefix the primary source's ids with one tag and every other source's with another."""
    prefix = F.when(_col(source_col) == F.lit(primary_source), F.lit(primary_prefix)).otherwise(
        F.lit(other_prefix)
    )
    return F.concat(prefix, _col(id_col))


def scoped_key_sql(id_col: str, source_col: str = "datasource") -> str:
    """SQL form of :func:`source_scoped_key`."""
    return f"concat(`{id_col}`, '-', `{source_col}`)"


def prefixed_key_sql(id_col: str, source_col: str = "datasource") -> str:
    """SQL form of :func:`source_prefixed_key` with the default prefixes."""
    return (
        f"concat(CASE WHEN `{source_col}` = '{PRIMARY_SOURCE}' THEN '{PRIMARY_PREFIX}' "
        f"ELSE '{OTHER_PREFIX}' END, `{id_col}`)"
    )
