"""Cash forecast from open balances with collection rates learned from payment history.

Instead of fixed factors per age band, the rate at which an open balance of a
given age is collected in each of the coming months is estimated from history:
at every past month end with ``months_ahead`` months of known outcome, every
line with a balance then is bucketed by age, and what it was paid in each
following 30-day period is summed.  A bucket's rate for period k is the
collected amount over the open amount.  The forecast applies those rates to
today's open balances, the unpaid remainders of partly paid lines included.

A line's month ends are listed beside it and summed before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.measures import money_sql
from revcycle.plans.reports import ar_category

MONTHS_AHEAD = 3
PERIOD_DAYS = 30


def open_lines(fact: DataFrame, day: str) -> DataFrame:
    """Lines with a positive ``balance`` at the end of ``day`` (SQL), their age ``bucket`` and what they are paid later."""
    paid = f"coalesce({money_sql('PaidAmount')}, 0)"
    later = f"coalesce(PaidDate > {day}, FALSE)"
    return fact.where(f"ServiceDate <= {day}").selectExpr(
        f"{ar_category(f'datediff({day}, ServiceDate)')} AS bucket",
        f"{money_sql('Amount')} - CASE WHEN {later} THEN 0 ELSE {paid} END AS balance",
        f"CASE WHEN {later} THEN {paid} ELSE 0 END AS paid_later",
        f"datediff(PaidDate, {day}) AS paid_after",
    ).where("balance > 0")


def learned_collection_rates(fact: DataFrame, as_of: date, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Per age bucket and forecast period: open amount, collected amount and their ratio."""
    last = f"last_day(add_months(last_day(DATE'{as_of.isoformat()}'), -{months_ahead}))"
    lines = fact.where(f"last_day(ServiceDate) <= {last}").selectExpr(
        "ServiceDate", "PaidDate", "Amount", "PaidAmount", f"explode(sequence(last_day(ServiceDate), {last}, interval 1 month)) AS month"
    )
    periods = range(1, months_ahead + 1)
    collected = [
        f"sum(CASE WHEN paid_after > {(k - 1) * PERIOD_DAYS} AND paid_after <= {k * PERIOD_DAYS} THEN paid_later ELSE 0 END) AS c{k}" for k in periods
    ]
    sums = open_lines(lines, "last_day(month)").groupBy("bucket").agg(F.sum("balance").alias("open_amount"), *[F.expr(c) for c in collected])
    rows = [F.struct(F.lit(k).alias("period"), F.col(f"c{k}").alias("collected")) for k in periods]
    long = sums.select("bucket", "open_amount", F.inline(F.array(*rows)))
    return long.withColumn("rate", (F.col("collected") / F.col("open_amount")).cast("double"))


def learned_cash_flow_forecast(fact: DataFrame, as_of: date, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Expected collections from today's open balances per age bucket and coming 30-day period.

    A bucket without history is forecast to collect nothing.
    """
    rates = learned_collection_rates(fact, as_of, months_ahead).select("bucket", "period", "rate")
    now = open_lines(fact, f"DATE'{as_of.isoformat()}'").groupBy("bucket").agg(F.count("*").alias("open_lines"), F.sum("balance").cast("double").alias("open_balance"))
    periods = F.explode(F.sequence(F.lit(1), F.lit(months_ahead))).alias("period")
    return (
        now.select("*", periods)
        .join(rates, ["bucket", "period"], "left")
        .withColumn("learned_rate", F.coalesce("rate", F.lit(0.0)))
        .select(
            F.col("bucket").alias("ar_aging_category"),
            "period",
            F.expr(f"date_add(DATE'{as_of.isoformat()}', period * {PERIOD_DAYS})").alias("period_end"),
            "open_lines",
            "open_balance",
            "learned_rate",
            F.round(F.col("open_balance") * F.col("learned_rate"), 2).alias("expected_collections"),
        )
    )
