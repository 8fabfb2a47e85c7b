"""Collections reports over the gold star.

Shared measures (defined once here):

* lag = days from ServiceDate to PaidDate; age = days from ServiceDate to ``as_of``;
  balance = Amount - coalesce(PaidAmount, 0).
* billed = sum of Amount; collected = sum of coalesce(PaidAmount, 0);
  rate = collected / billed * 100.
* within(n) = rows with a PaidDate and lag <= n, as a share of all rows.

Plan notes.  A report that left-joins a dimension only to count a line once
per matching dimension row never needs the dimension's columns, so the
dimension is first reduced to one row per key with its row count ``k`` and
each group of lines is weighted by ``k``: no line is ever duplicated.  All
reports that use a dimension aggregate the fact by its foreign keys first
(partial aggregation before the shuffle), join the small aggregate to the
dimension, and re-group.
Money is summed exactly as decimals; ratios round half-up from exact values.
Expressions are written as SQL text: Catalyst sees the same plan, and the
driver builds it with a handful of calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from revcycle.functions.measures import money_sql, ratio_sql

DEFAULT_AS_OF = date(2026, 6, 30)

AMOUNT = money_sql("Amount")
PAID = money_sql("PaidAmount")
COLLECTED = f"coalesce({PAID}, CAST(0 AS decimal(18,4)))"
IS_PAID = "PaidDate IS NOT NULL"


def within(days: int) -> str:
    """SQL test: the line has a PaidDate and was paid at most ``days`` days after service."""
    return f"({IS_PAID} AND lag <= {days})"


# --- shared steps ------------------------------------------------------------

def trailing_months(df: DataFrame, months: int, as_of: date, column: str = "ServiceDate") -> DataFrame:
    """Rows on or after ``as_of`` minus ``months`` calendar months (month end clamped); no upper bound."""
    return df.where(F.expr(f"{column} >= add_months(DATE'{as_of.isoformat()}', -{months})"))


def with_measures(fact: DataFrame, as_of: date) -> DataFrame:
    """Add lag, age and the exact open balance once, for every later expression."""
    return fact.selectExpr(
        "*",
        "datediff(PaidDate, ServiceDate) AS lag",
        f"datediff(DATE'{as_of.isoformat()}', ServiceDate) AS age",
        f"{AMOUNT} - {COLLECTED} AS balance",
    )


def open_balances(df: DataFrame) -> DataFrame:
    """Lines with a positive open balance (a NULL Amount gives no balance)."""
    return df.where("balance > 0")


def key_multiplicity(dim: DataFrame, key: str, name: str) -> DataFrame:
    """One row per dimension key with the number of dimension rows holding it."""
    return dim.where(f"{key} IS NOT NULL").groupBy(F.col(key).alias(f"_{name}_key")).agg(
        F.count(F.lit(1)).alias(f"_{name}_k")
    )


def aggregate_left_joined(
    lines: DataFrame, group: str, sums: dict[str, str], lookups: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Sums by ``group`` (``<expression> AS <name>``) over what a chain of left joins would make of the lines.

    The lines are summed by group and foreign keys before any join.
    """
    partials = _agg(lines, [group, *[key for key, _, _ in lookups]], [f"{sum_sql} AS {name}" for name, sum_sql in sums.items()])
    return _agg(weight_by_left_joins(partials, lookups), [group.split(" AS ")[-1]], [f"sum({name} * w) AS {name}" for name in sums])


def weight_by_left_joins(fact: DataFrame, lookups: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``w``: the number of rows a chain of left joins would make of each row."""
    out = fact
    factors = []
    for i, (fk, dim, key) in enumerate(lookups):
        name = f"d{i}"
        out = out.join(key_multiplicity(dim, key, name), F.col(fk) == F.col(f"_{name}_key"), "left")
        factors.append(f"coalesce(_{name}_k, 1)")
    return out.selectExpr("*", f"CAST({' * '.join(factors) or '1'} AS bigint) AS w")


def label_order(column: str, labels: Sequence[str]) -> str:
    """SQL sort key placing labels in business order (unknown labels last)."""
    cases = " ".join(f"WHEN {column} = '{label}' THEN {i}" for i, label in enumerate(labels))
    return f"CASE {cases} ELSE {len(labels)} END"


def bucket(value: str, edges: Sequence[tuple[int, str]], otherwise: str) -> str:
    """SQL: the label of the first ``value <= edge``; NULL falls to ``otherwise``."""
    cases = " ".join(f"WHEN {value} <= {edge} THEN '{label}'" for edge, label in edges)
    return f"CASE {cases} ELSE '{otherwise}' END"


def _agg(df: DataFrame, keys: Sequence[str], exprs: Sequence[str]) -> DataFrame:
    grouped = df.groupBy(*[F.expr(k) for k in keys]) if keys else df.groupBy()
    return grouped.agg(*[F.expr(e) for e in exprs])


def _ordered(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by SQL expressions, each optionally followed by ``DESC NULLS LAST`` or ``DESC``."""
    cols = []
    for k in keys:
        if k.endswith(" DESC NULLS LAST"):
            cols.append(F.expr(k[: -len(" DESC NULLS LAST")]).desc_nulls_last())
        elif k.endswith(" DESC"):
            cols.append(F.expr(k[: -len(" DESC")]).desc())
        else:
            cols.append(F.expr(k))
    return df.orderBy(*cols)


# --- collection turnaround --------------------------------------------------

TURNAROUND_BUCKETS = ["0-30 days", "31-60 days", "61-90 days", "90+ days", "Unpaid"]


def collection_turnaround(
    fact: DataFrame, dim_department: DataFrame, dim_provider: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Last ``months`` of lines by payment-lag bucket (unpaid lines in their own bucket)."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    lag_bucket = bucket("lag", [(30, "0-30 days"), (60, "31-60 days"), (90, "61-90 days")], "90+ days")
    days = "CASE WHEN PaidDate IS NULL THEN age ELSE lag END"
    agg = aggregate_left_joined(
        lines,
        f"CASE WHEN PaidDate IS NULL THEN 'Unpaid' ELSE {lag_bucket} END AS aging_bucket",
        {
            "transaction_count": "count(1)",
            "billed": f"sum({AMOUNT})",
            "collected": f"sum({COLLECTED})",
            "day_sum": f"sum({days})",
            "day_n": f"count({days})",
        },
        [("FK_DeptID", dim_department, "Dept_Id"), ("FK_ProviderID", dim_provider, "ProviderID")],
    )
    out = agg.selectExpr(
        "aging_bucket",
        "transaction_count",
        "CAST(billed AS double) AS total_billed",
        "CAST(collected AS double) AS total_collected",
        f"{ratio_sql('collected * 100', 'billed', 2)} AS collection_rate",
        f"{ratio_sql('day_sum', 'day_n', 1)} AS avg_days_to_payment",
    )
    return _ordered(out, label_order("aging_bucket", TURNAROUND_BUCKETS))


# --- aged receivables --------------------------------------------------------

AR_CATEGORIES = ["Current (0-30)", "Past Due (31-60)", "Past Due (61-90)", "Past Due (91-120)", "Past Due (120+)"]


def ar_category(age: str) -> str:
    """SQL: the receivables age bucket of an age in days (NULL lands in the oldest)."""
    return bucket(age, [(30, AR_CATEGORIES[0]), (60, AR_CATEGORIES[1]), (90, AR_CATEGORIES[2]), (120, AR_CATEGORIES[3])], AR_CATEGORIES[4])


def aged_receivables(fact: DataFrame, dim_department: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Open balances over all dates by age bucket, with each bucket's share of the total."""
    lines = open_balances(with_measures(fact, as_of))
    agg = aggregate_left_joined(
        lines,
        f"{ar_category('age')} AS ar_aging_category",
        {"claim_count": "count(1)", "ar": "sum(balance)"},
        [("FK_DeptID", dim_department, "Dept_Id")],
    )
    agg = agg.withColumn("total", F.sum("ar").over(Window.partitionBy()))
    out = agg.selectExpr(
        "ar_aging_category",
        "claim_count",
        "CAST(ar AS double) AS total_ar",
        f"{ratio_sql('ar * 100', 'total', 2)} AS ar_percentage",
        f"{ratio_sql('ar', 'claim_count', 2)} AS avg_outstanding_per_claim",
    )
    return _ordered(out, label_order("ar_aging_category", AR_CATEGORIES))


# --- monthly collections -----------------------------------------------------

def monthly_collections(fact: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Month-by-month billed, collected, rate and cumulative 30/60/90-day collection shares."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    agg = _agg(
        lines,
        ["date_format(ServiceDate, 'yyyy-MM') AS service_month"],
        [
            "count(1) AS total_transactions",
            f"sum({AMOUNT}) AS billed",
            f"sum({COLLECTED}) AS collected",
            f"count_if({within(30)}) AS n30",
            f"count_if({within(60)}) AS n60",
            f"count_if({within(90)}) AS n90",
            f"sum(CASE WHEN {IS_PAID} THEN lag END) AS lag_sum",
            f"count_if({IS_PAID}) AS paid_n",
        ],
    )
    out = agg.selectExpr(
        "service_month",
        "total_transactions",
        "CAST(billed AS double) AS total_billed",
        "CAST(collected AS double) AS total_collected",
        f"{ratio_sql('collected * 100', 'billed', 2)} AS overall_collection_rate",
        f"{ratio_sql('n30 * 100', 'total_transactions', 2)} AS pct_collected_30_days",
        f"{ratio_sql('n60 * 100', 'total_transactions', 2)} AS pct_collected_60_days",
        f"{ratio_sql('n90 * 100', 'total_transactions', 2)} AS pct_collected_90_days",
        f"{ratio_sql('lag_sum', 'paid_n', 1)} AS avg_collection_days",
    )
    return out.orderBy("service_month")


# --- department and provider performance ------------------------------------

PARTIALS = [
    "count(1) AS n",
    f"sum({AMOUNT}) AS billed",
    f"sum({COLLECTED}) AS collected",
    f"count_if({within(30)}) AS n30",
    f"count_if({within(90)}) AS n90",
    "sum(CASE WHEN balance > 0 AND age > 90 THEN balance ELSE 0 END) AS ar90",
    f"sum(CASE WHEN {IS_PAID} THEN lag END) AS lag_sum",
    f"count_if({IS_PAID}) AS paid_n",
]
PARTIAL_NAMES = ["n", "billed", "collected", "n30", "n90", "ar90", "lag_sum", "paid_n"]


def _regroup(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate decomposable partial sums to a coarser grouping."""
    return _agg(partials, keys, [f"sum({c}) AS {c}" for c in PARTIAL_NAMES])


def rating_sql(n_within: str, n: str, bands: Sequence[tuple[int, str]], otherwise: str) -> str:
    """SQL label from the exact share ``n_within / n`` (in percent) against ``>=`` thresholds."""
    cases = " ".join(f"WHEN {n} > 0 AND {n_within} * 100 >= {n} * {t} THEN '{label}'" for t, label in bands)
    return f"CASE {cases} ELSE '{otherwise}' END"


DEPARTMENT_RATINGS = [(93, "Excellent"), (80, "Good"), (70, "Fair")]

PERFORMANCE_COLUMNS = {
    "billed": f"{ratio_sql('billed', '1', 2)}",
    "collected": f"{ratio_sql('collected', '1', 2)}",
    "rate": f"{ratio_sql('collected * 100', 'billed', 2)}",
    "p30": f"{ratio_sql('n30 * 100', 'n', 2)}",
    "p90": f"{ratio_sql('n90 * 100', 'n', 2)}",
    "ar90": f"{ratio_sql('ar90', '1', 2)}",
    "days": f"{ratio_sql('lag_sum', 'paid_n', 1)}",
}


def department_performance(fact: DataFrame, dim_department: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per department name: rates, aged receivables and a rating from the 30-day share."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    partials = _agg(lines, ["FK_DeptID"], PARTIALS)
    joined = partials.join(dim_department.select("Dept_Id", "Name"), F.col("FK_DeptID") == F.col("Dept_Id"), "inner")
    agg = _regroup(joined, ["Name AS Department"])
    c = PERFORMANCE_COLUMNS
    out = agg.selectExpr(
        "Department",
        "n AS total_claims",
        f"{c['billed']} AS total_billed",
        f"{c['collected']} AS total_collected",
        f"{c['rate']} AS collection_rate",
        f"{c['p30']} AS pct_30_day_collection",
        f"{c['p90']} AS pct_90_day_collection",
        f"{c['ar90']} AS ar_over_90_days",
        f"{c['days']} AS avg_collection_days",
        f"{rating_sql('n30', 'n', DEPARTMENT_RATINGS, 'Needs Improvement')} AS performance_rating",
    )
    return _ordered(out, "collection_rate DESC NULLS LAST", "Department")


def provider_efficiency(
    fact: DataFrame,
    dim_provider: DataFrame,
    dim_department: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    min_rows: int = 10,
    months: int = 6,
) -> DataFrame:
    """Per provider name and the line's department name, for groups of at least ``min_rows`` lines."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    partials = _agg(lines, ["FK_ProviderID", "FK_DeptID"], PARTIALS)
    joined = partials.join(
        dim_provider.select("ProviderID", "FirstName", "LastName"), F.col("FK_ProviderID") == F.col("ProviderID"), "inner"
    ).join(dim_department.select("Dept_Id", "Name"), F.col("FK_DeptID") == F.col("Dept_Id"), "inner")
    agg = _regroup(joined, ["FirstName", "LastName", "Name"]).where(f"n >= {int(min_rows)}")
    c = PERFORMANCE_COLUMNS
    out = agg.selectExpr(
        "concat(FirstName, ' ', LastName) AS Provider",
        "Name AS Department",
        "n AS total_transactions",
        f"{c['rate']} AS collection_rate",
        f"{c['p30']} AS quick_collection_rate",
        f"{c['ar90']} AS aged_ar_amount",
        f"{c['days']} AS avg_collection_days",
    )
    return _ordered(out, "collection_rate DESC NULLS LAST", "quick_collection_rate DESC NULLS LAST", "Provider", "Department")


# --- payment status mix ------------------------------------------------------

PAYMENT_STATUS = (
    "CASE WHEN PaidAmount IS NULL OR PaidAmount = 0 THEN 'Unpaid' "
    "WHEN PaidAmount < Amount THEN 'Partial Payment' ELSE 'Full Payment' END"
)


def payment_status_mix(
    fact: DataFrame,
    dim_cpt_code: DataFrame,
    dim_department: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    months: int = 6,
) -> DataFrame:
    """Counts, shares, amounts and mean age of unpaid, partially and fully paid lines.

    The diagnosis dimension holds each code once, so joining it would change no figure.
    """
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    agg = aggregate_left_joined(
        lines,
        f"{PAYMENT_STATUS} AS payment_status",
        {
            "claim_count": "count(1)",
            "amount": f"sum({AMOUNT})",
            "paid": f"sum({PAID})",
            "age_sum": "sum(age)",
            "age_n": "count(age)",
        },
        [("ProcedureCode", dim_cpt_code, "cpt_codes"), ("FK_DeptID", dim_department, "Dept_Id")],
    )
    agg = agg.withColumn("total", F.sum("claim_count").over(Window.partitionBy()))
    out = agg.selectExpr(
        "payment_status",
        "claim_count",
        f"{ratio_sql('claim_count * 100', 'total', 2)} AS percentage",
        "CAST(amount AS double) AS total_amount",
        "CAST(paid AS double) AS total_paid",
        f"{ratio_sql('age_sum', 'age_n', 1)} AS avg_days_outstanding",
    )
    return _ordered(out, "claim_count DESC", "payment_status")


# --- cash flow projection ----------------------------------------------------

# Collection periods: (label, lowest age, highest age, collection factor in percent).
CASH_FLOW_BANDS = [
    ("Next 30 Days", None, 60, 75),
    ("Next 30-60 Days", 61, 90, 50),
    ("Beyond 60 Days", 91, None, 25),
]


def cash_flow_projection(fact: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Open balances of the last ``months`` in three age bands with fixed factors; always three rows.

    One aggregate over the fact computes all bands; the three rows are then
    produced from that single row.
    """
    lines = open_balances(with_measures(trailing_months(fact, months, as_of), as_of))
    aggs, rows = [], []
    for i, (label, low, high, factor) in enumerate(CASH_FLOW_BANDS):
        tests = ["TRUE"] + ([f"age >= {low}"] if low is not None else []) + ([f"age <= {high}"] if high is not None else [])
        cond = " AND ".join(tests)
        aggs += [f"count_if({cond}) AS n{i}", f"sum(CASE WHEN {cond} THEN balance END) AS s{i}"]
        rows.append(
            f"named_struct('collection_period', '{label}', 'eligible_claims', CAST(n{i} AS bigint), "
            f"'potential_collections', CAST(s{i} AS double), "
            f"'projected_collections', {ratio_sql(f's{i} * {factor}', '100', 2)}, '_order', {i})"
        )
    one = _agg(lines, [], aggs)
    return one.selectExpr(f"inline(array({', '.join(rows)}))").orderBy("_order").drop("_order")


# --- KPI summary -------------------------------------------------------------

KPI_TARGETS = [(93, "Target Achieved"), (73, "Approaching Target")]


def kpi_summary(fact: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """One-row scorecard for the last ``months``; also one row on empty input."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of)
    one = _agg(lines, [], PARTIALS)
    c = PERFORMANCE_COLUMNS
    return one.selectExpr(
        "'Current Quarter Performance' AS metric_period",
        "n AS total_transactions",
        f"{c['billed']} AS total_billed",
        f"{c['collected']} AS total_collected",
        f"{c['rate']} AS overall_collection_rate",
        f"{c['p30']} AS pct_collected_30_days",
        f"{c['p90']} AS pct_collected_90_days",
        f"{c['ar90']} AS aged_ar_90_plus",
        f"{c['days']} AS avg_collection_days",
        f"{rating_sql('n30', 'n', KPI_TARGETS, 'Below Target')} AS performance_vs_target",
    )


# --- payment lag histogram ---------------------------------------------------

def payment_lag_histogram(fact: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 12, max_lag: int = 180) -> DataFrame:
    """Lines and amount collected per days-to-payment value up to ``max_lag``."""
    lines = with_measures(trailing_months(fact, months, as_of), as_of).where(f"{IS_PAID} AND lag <= {int(max_lag)}")
    agg = _agg(lines, ["CAST(lag AS int) AS days_to_payment"], ["count(1) AS frequency", f"CAST(sum({PAID}) AS double) AS total_collected"])
    return agg.orderBy("days_to_payment")


def paid_within(days: int):
    """Column test used by other reports: paid at most ``days`` days after service."""
    return F.expr(within(days))


# --- all reports in one list ------------------------------------------------------

def figures(report: DataFrame, name: str, key: list[str]) -> DataFrame:
    """``report``, ``row_key``, ``measure`` and ``value``: one row per numeric figure of a report.

    Several key columns are joined by ``|``, with NULL as empty text.
    """
    parts = [F.col(c).cast("string") for c in key]
    row_key = parts[0] if len(parts) == 1 else F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    values = report.select(F.lit(name).alias("report"), row_key.alias("row_key"), *[F.col(c).cast("double").alias(c) for c in measures])
    return values.unpivot(["report", "row_key"], measures, "measure", "value")
