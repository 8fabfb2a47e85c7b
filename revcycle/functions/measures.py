"""Money, day counts and exactly rounded ratios.

Money is summed as ``decimal(18,4)`` so totals do not depend on the order in
which partitions are combined, and converted to double only at the end.
Ratios and averages are rounded half-up from the exact quotient with integral
division, so a value that sits exactly on a half rounds the same way on every
engine and every partitioning.

Most helpers come in two forms: a SQL expression string (``*_sql``), which
costs one call to build however long it is, and a :class:`Column`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sql(expr: str) -> str:
    return f"CAST({expr} AS {MONEY})"


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal with four places."""
    return F.expr(money_sql(c)) if isinstance(c, str) else c.cast(MONEY)


def money_to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed days from ``start`` to ``end`` (``datediff`` takes the end first)."""
    return F.datediff(_col(end), _col(start))


def ratio_sql(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half-up (away from zero) to ``places`` decimals, as double.

    ``num`` and ``den`` are integral or decimal SQL expressions.  The quotient is
    never formed approximately: ``q = (2*|num|*10^places + |den|) div (2*|den|)``
    is the rounded magnitude in units of ``10^-places``.  NULL when ``den`` is 0
    or NULL.
    """
    scale = 10**places
    n, d = f"({num})", f"({den})"
    safe_d = f"(CASE WHEN abs{d} <> 0 THEN abs{d} END)"
    q = f"((abs{n} * {2 * scale} + {safe_d}) div ({safe_d} * 2))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -1 ELSE 1 END)"
    return f"(CAST({sign} * {q} AS DOUBLE) / {float(scale)})"


def ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """Column form of :func:`ratio_sql`; string arguments are SQL expressions."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(num, den, places))
    n, d = _col(num) if not isinstance(num, str) else F.expr(num), _col(den) if not isinstance(den, str) else F.expr(den)
    scale = 10**places
    safe_d = F.when(F.abs(d) != 0, F.abs(d))
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + safe_d, safe_d * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(scale))


def half_up(value: str | Column, places: int) -> Column:
    """Round an exact (decimal or integral) value half-up to ``places``, as double."""
    return ratio_half_up(value, "1" if isinstance(value, str) else F.lit(1), places)
