"""When and how billed money comes in: unpaid shares, receivable days, decisions, settlement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import days_between, money
from revcycle.operators.quality import current_clean_rows

# --- payment survival -------------------------------------------------------------


def payment_survival_curve(silver_transactions: DataFrame, as_of: date) -> DataFrame:
    """Share of each payor's lines still unpaid after each day on which some are paid.

    A Kaplan-Meier estimate: an unpaid line counts as at risk up to its age at
    ``as_of`` and says nothing about later days.  Lines are counted by payor and
    day first, so the running totals cover days, not lines.
    """
    paid = F.coalesce(F.col("PaidDate") <= F.lit(as_of), F.lit(False))
    followed = F.when(paid, F.greatest(days_between("ServiceDate", "PaidDate"), F.lit(0))).otherwise(days_between("ServiceDate", F.lit(as_of)))
    lines = current_clean_rows(silver_transactions).where(F.col("ServiceDate") <= F.lit(as_of))
    days = lines.groupBy("PayorID", followed.alias("day")).agg(F.count("*").alias("lines"), F.count_if(paid).alias("paid_count"))
    later = Window.partitionBy("PayorID").orderBy(F.desc("day"))
    so_far = Window.partitionBy("PayorID").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("lines").over(later)).where("paid_count > 0")
    left = F.product(1 - F.col("paid_count") / F.col("at_risk")).over(so_far)
    return at_risk.select("PayorID", "day", "at_risk", "paid_count", left.alias("share_unpaid"))


# --- receivable days ----------------------------------------------------------------

BILLING_DAYS = 90


def accounts_receivable_days(fact: DataFrame, as_of: date, first_month_end: date = date(2022, 3, 31)) -> DataFrame:
    """Open balances of each hospital at each month end, in days of its billing over the last 90 days.

    A line's balance is its whole amount until it is paid and the remainder
    after; it counts while positive.  So each line changes the total in at most
    two months, and its amount is billed in at most four 90-day spans.  These
    changes are summed by month before running totals are taken.
    """
    first, last = F.last_day(F.lit(first_month_end)), F.last_day(F.lit(as_of))
    zero = F.lit(0).cast("decimal(18,4)")

    def months(start, end):
        return F.transform(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")), F.last_day)

    known = fact.where("ServiceDate IS NOT NULL")
    whole = F.greatest(F.coalesce(money("Amount"), zero), zero)
    rest = F.when(F.col("Amount").isNull(), zero).otherwise(F.greatest(money("Amount") - F.coalesce(money("PaidAmount"), zero), zero))
    billed_in, paid_in = F.last_day("ServiceDate"), F.last_day("PaidDate")
    paid_at_once = F.coalesce(paid_in <= billed_in, F.lit(False))
    changes = F.array(
        F.struct(billed_in.alias("month"), F.when(paid_at_once, rest).otherwise(whole).alias("open")),
        F.struct(paid_in.alias("month"), F.when(paid_at_once, zero).otherwise(rest - whole).alias("open")),
    )
    opened = known.select("datasource", F.inline(changes)).where("month IS NOT NULL").select("datasource", F.greatest("month", first).alias("month"), "open", zero.alias("billed"))
    by_day = known.groupBy("datasource", "ServiceDate").agg(F.coalesce(F.sum(money("Amount")), zero).alias("billed"))
    counted = F.explode(months(F.col("ServiceDate"), F.date_add("ServiceDate", BILLING_DAYS - 1)))
    billed = by_day.select("datasource", "ServiceDate", counted.alias("month"), zero.alias("open"), "billed")
    billed = billed.where((days_between("ServiceDate", "month") < BILLING_DAYS) & (F.col("month") >= first)).drop("ServiceDate")
    calendar = fact.select("datasource").distinct().select("datasource", F.explode(months(first, last)).alias("month"), zero.alias("open"), zero.alias("billed"))
    totals = opened.unionByName(billed).unionByName(calendar).where(F.col("month") <= last).groupBy("datasource", "month")
    running = Window.partitionBy("datasource").orderBy("month")
    sums = totals.agg(F.sum("open").alias("open"), F.sum("billed").cast("double").alias("billed_90_days"))
    sums = sums.withColumn("total_ar", F.sum("open").over(running).cast("double"))
    daily = F.nullif(F.col("billed_90_days"), F.lit(0.0)) / BILLING_DAYS
    return sums.select("datasource", F.col("month").alias("snapshot_date"), "total_ar", "billed_90_days", (F.col("total_ar") / daily).alias("ar_days"))


# --- payor decisions ------------------------------------------------------------------


def payor_decision_times(silver_claims: DataFrame, staged_claims: DataFrame, as_of: date) -> DataFrame:
    """Days from submission to each payor's first decision, and the age of its oldest open claim.

    ``staged_claims`` holds all versions of all claims; the first one with a
    status other than pending dates the decision.
    """
    status = F.lower(F.trim("ClaimStatus"))
    decided = staged_claims.where(F.col("ClaimID").isNotNull() & (status != "") & (status != "pending"))
    decisions = decided.groupBy("ClaimID").agg(F.min("SRC_ModifiedDate").alias("decided_on"))
    claims = current_clean_rows(silver_claims).select("ClaimID", "PayorID", "ClaimDate").join(decisions, "ClaimID", "left")
    days = days_between("ClaimDate", "decided_on")
    open_days = F.when(F.col("decided_on").isNull(), days_between("ClaimDate", F.lit(as_of)))
    return claims.groupBy("PayorID").agg(
        F.count("*").alias("claim_count"),
        F.count("decided_on").alias("decided_count"),
        F.avg(days).alias("avg_days"),
        F.median(days).alias("median_days"),
        F.max(open_days).alias("oldest_open_days"),
    )


# --- settlement -------------------------------------------------------------------------

#: Debts and credits of a patient that are matched in one group.
MATCHED_AT_ONCE = 20_000
_NO_DATE = date(9999, 12, 31)


def _entries(fact: DataFrame) -> DataFrame:
    """Every debt and credit in cents, with its date; refunds are debts, negative charges credits."""

    def cents(amount: str):
        return (F.round(F.col(amount).cast("decimal(28,8)"), 2) * 100).cast("long")

    both = F.array(*[F.struct(cents(a).alias("cents"), F.col(d).alias("on"), F.lit(s).alias("sign")) for a, d, s in (("Amount", "ServiceDate", 1), ("PaidAmount", "PaidDate", -1))])
    entries = fact.select(F.col("FK_PatientID").alias("patient_key"), F.col("TransactionID").alias("line"), F.inline(both)).where("cents <> 0")
    entries = entries.select("patient_key", "line", F.coalesce("on", F.lit(_NO_DATE)).alias("on"), (F.col("cents") * F.col("sign") > 0).alias("is_debt"), F.abs("cents").alias("cents"))
    return entries.where("patient_key IS NOT NULL AND is_debt IS NOT NULL")


def payment_allocation(fact: DataFrame, matched_at_once: int = MATCHED_AT_ONCE) -> DataFrame:
    """Cents that each line's payments settle of each line, the oldest debts first.

    A patient's debts, laid end to end by date, cover a stretch of cents, and so
    do the credits; where a debt and a credit lie over each other, one settles
    the other.  Running totals are taken over days and then within a day, and
    long stretches are cut into spans matched side by side, so one patient may
    hold any share of all lines.
    """
    entries = _entries(fact)
    side = ["patient_key", "is_debt"]
    in_day = Window.partitionBy(*side, "on").orderBy("line", "cents")
    placed = entries.withColumn("in_day", F.sum("cents").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A day's last entry holds its totals.  Taken from there, days and entries come out of one shuffle of the fact.
    days = placed.withColumns({"entries": F.row_number().over(in_day), "goes_on": F.lead(F.lit(True), default=False).over(in_day)})
    days = days.where("NOT goes_on").select(*side, "on", F.col("in_day").alias("cents"), "entries")
    earlier, patient = Window.partitionBy(*side).orderBy("on"), Window.partitionBy("patient_key")
    # A span holds about matched_at_once entries of average size; each entry is cut at span edges.
    width = F.ceil(F.sum("cents").over(patient) / F.ceil(F.sum("entries").over(patient) / matched_at_once))
    days = days.select(*side, "on", (F.sum("cents").over(earlier) - F.col("cents")).alias("before"), width.alias("width"))
    placed = placed.join(days, [*side, "on"]).withColumn("end", F.col("before") + F.col("in_day"))
    pieces = placed.select("patient_key", "line", "is_debt", "end", "width", F.expr("explode(sequence((end - cents) div width, (end - 1) div width)) AS span"))
    pieces = pieces.withColumn("end", F.least("end", (F.col("span") + 1) * F.col("width")))
    # Between two neighbouring ends lies one debt and one credit: those that end next.
    order = Window.partitionBy("patient_key", "span").orderBy(F.desc("end"), "is_debt")
    up_to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = pieces.select(
        "patient_key",
        F.last(F.when(~F.col("is_debt"), F.col("line")), ignorenulls=True).over(up_to_here).alias("paying_line"),
        F.last(F.when(F.col("is_debt"), F.col("line")), ignorenulls=True).over(up_to_here).alias("settled_line"),
        (F.col("end") - F.coalesce(F.lead("end").over(order), F.col("span") * F.col("width"))).alias("cents"),
    )
    moved = moved.where("cents > 0 AND paying_line IS NOT NULL AND settled_line IS NOT NULL")
    return moved.groupBy("patient_key", "paying_line", "settled_line").agg(F.sum("cents").alias("cents"))
