"""Column expressions shared by every layer.

All helpers return :class:`pyspark.sql.Column` objects built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from revcycle.functions.keys import source_prefixed_key, source_scoped_key
from revcycle.functions.measures import (
    MONEY,
    days_between,
    half_up,
    money,
    money_to_double,
    ratio_half_up,
)
from revcycle.functions.parsing import parse_iso_date, parse_plain_number, utc_date, utc_midnight

__all__ = [
    "MONEY",
    "days_between",
    "half_up",
    "money",
    "money_to_double",
    "parse_iso_date",
    "parse_plain_number",
    "ratio_half_up",
    "source_prefixed_key",
    "source_scoped_key",
    "utc_date",
    "utc_midnight",
]
