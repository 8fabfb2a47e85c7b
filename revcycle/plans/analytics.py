"""Further collections analytics over the star, the claim history and the code tree."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import days_between, money, parse_plain_number, ratio_half_up
from revcycle.operators.quality import current_clean_rows
from revcycle.operators.tree import reachable_paths
from revcycle.plans.ingest import find_root_url
from revcycle.plans.reports import AR_CATEGORIES, ar_category, paid_within, trailing_months



def _zero() -> Column:
    return F.lit(0).cast("decimal(18,4)")


# --- receivables as they stood at each month end --------------------------------

def month_ends(spark, first: date, last: date) -> DataFrame:
    """Calendar of month ends from ``first``'s month through ``last``'s month."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.last_day(F.lit(first)), F.last_day(F.lit(last)), F.expr("interval 1 month"))
        ).alias("m")
    ).select(F.last_day("m").alias("snapshot_date"))


def month_end_ar_snapshots(fact: DataFrame, as_of: date, first_month_end: date = date(2022, 1, 31)) -> DataFrame:
    """Open receivables by age bucket at every month end up to ``as_of``'s.

    A line is open at month end M when ServiceDate <= M and its balance at M
    (the whole Amount before its PaidDate, the remainder after) is positive.
    Within its first 120 days a line falls in at most five month ends, which
    are enumerated.  After that it stays in the oldest bucket, whose totals
    change only when the line enters it or is paid; those changes are summed
    per month and accumulated over the calendar.  Each line thus yields a
    bounded number of rows however many months are reported.
    """
    spark = fact.sparkSession
    last_m = F.last_day(F.lit(as_of))
    first_m = F.lit(first_month_end)
    lines = fact.where(F.col("Amount").isNotNull() & F.col("ServiceDate").isNotNull()).select(
        "ServiceDate",
        "PaidDate",
        money("Amount").alias("amount"),
        (money("Amount") - F.coalesce(money("PaidAmount"), _zero())).alias("after"),
    )

    def balance_at(m: Column) -> Column:
        return F.when(F.col("PaidDate").isNull() | (F.col("PaidDate") > m), F.col("amount")).otherwise(F.col("after"))

    # Month ends at ages 0..120: listed one by one.
    early = lines.select(
        "*",
        F.explode(
            F.sequence(F.last_day("ServiceDate"), F.last_day(F.date_add("ServiceDate", 120)), F.expr("interval 1 month"))
        ).alias("m0"),
    ).select("*", F.last_day("m0").alias("m"))
    early = early.where(
        (days_between("ServiceDate", "m") <= 120) & (F.col("m") >= first_m) & (F.col("m") <= last_m)
    ).select("m", F.expr(ar_category("datediff(m, ServiceDate)")).alias("cat"), balance_at(F.col("m")).alias("bal"))
    early_sum = early.where(F.col("bal") > 0).groupBy("m", "cat").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bal").alias("s")
    )

    # Oldest bucket: changes when the line enters it and when it is paid.
    enter = F.last_day(F.date_add("ServiceDate", 121))
    paid_m = F.last_day(F.col("PaidDate"))
    pre, post = F.col("amount"), F.col("after")
    events = lines.select(
        F.array(
            F.struct(
                enter.alias("m"),
                F.when(balance_at(enter) > 0, 1).otherwise(0).alias("dn"),
                F.when(balance_at(enter) > 0, balance_at(enter)).otherwise(_zero()).alias("ds"),
            ),
            F.when(
                F.col("PaidDate").isNotNull() & (paid_m > enter),
                F.struct(
                    paid_m.alias("m"),
                    ((F.when(post > 0, 1).otherwise(0)) - F.when(pre > 0, 1).otherwise(0)).alias("dn"),
                    (F.when(post > 0, post).otherwise(_zero()) - F.when(pre > 0, pre).otherwise(_zero())).alias("ds"),
                ),
            ),
        ).alias("ev")
    ).select(F.inline(F.filter("ev", lambda e: e.isNotNull())))
    deltas = events.select(F.greatest(F.col("m"), first_m).alias("m"), "dn", "ds").where(F.col("m") <= last_m)
    deltas = deltas.groupBy("m").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds"))
    calendar = month_ends(spark, first_month_end, as_of).withColumnRenamed("snapshot_date", "m")
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    old = calendar.join(deltas, "m", "left").select(
        "m",
        F.lit(AR_CATEGORIES[-1]).alias("cat"),
        F.sum(F.coalesce(F.col("dn"), F.lit(0))).over(running).alias("n"),
        F.sum(F.coalesce(F.col("ds"), _zero())).over(running).alias("s"),
    )
    total = early_sum.unionByName(old).groupBy("m", "cat").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return total.where(F.col("n") > 0).select(
        F.col("m").alias("snapshot_date"),
        F.col("cat").alias("ar_aging_category"),
        F.col("n").cast("bigint").alias("claim_count"),
        F.col("s").cast("double").alias("total_ar"),
    )


# --- claims --------------------------------------------------------------------------

def current_claims(silver_claims: DataFrame) -> DataFrame:
    return current_clean_rows(silver_claims)


def claim_transaction_reconciliation(silver_claims: DataFrame, fact: DataFrame) -> DataFrame:
    """Each current claim against the sum of its billing lines."""
    claims = current_claims(silver_claims).select("ClaimID", "SRC_ClaimID", "datasource", "ClaimAmount")
    lines = fact.groupBy(F.col("ClaimID").alias("_cid"), F.col("datasource").alias("_src")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(money("Amount")).alias("billed")
    )
    joined = claims.join(
        lines, (F.col("SRC_ClaimID") == F.col("_cid")) & (F.col("datasource") == F.col("_src")), "left"
    )
    amount = parse_plain_number("ClaimAmount")
    n = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    diff = amount - F.col("billed")
    status = (
        F.when(n == 0, F.lit("no lines"))
        .when(amount.isNull(), F.lit("unparsed amount"))
        .when(F.abs(diff) < F.lit(0.005).cast("decimal(10,3)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "ClaimID",
        n.alias("line_count"),
        F.col("billed").cast("double").alias("lines_billed"),
        amount.cast("double").alias("claim_amount"),
        diff.cast("double").alias("difference"),
        status.alias("status"),
    )


def denial_rate_by_payor(silver_claims: DataFrame) -> DataFrame:
    """Denied or rejected share of current claims per payor (status trimmed, case ignored)."""
    status = F.lower(F.trim(F.col("ClaimStatus")))
    agg = current_claims(silver_claims).groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(status.isin("denied", "rejected")).alias("denied_count"),
        F.count_if(status == "pending").alias("pending_count"),
    )
    return agg.select(
        "PayorID", "claim_count", "denied_count", "pending_count",
        ratio_half_up(F.col("denied_count") * 100, F.col("claim_count"), 2).alias("denial_rate"),
    ).orderBy(F.col("denial_rate").desc_nulls_last(), F.col("PayorID").asc_nulls_first())


def patient_responsibility_summary(silver_claims: DataFrame) -> DataFrame:
    """Monthly deductible, coinsurance and copay per hospital, from the claims' money texts."""
    fields = ["Deductible", "Coinsurance", "Copay"]
    claims = current_claims(silver_claims)
    parsed = {f: parse_plain_number(f) for f in fields}
    unparsed = sum((F.when(parsed[f].isNull(), 1).otherwise(0) for f in fields), F.lit(0))
    agg = claims.groupBy("datasource", F.date_format("ServiceDate", "yyyy-MM").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        *[F.sum(parsed[f]).alias(f.lower()) for f in fields],
        F.sum(unparsed).alias("unparsed_values"),
    )
    return agg.select(
        "datasource", "service_month", "claim_count",
        *[F.coalesce(F.col(f.lower()).cast("double"), F.lit(0.0)).alias(f.lower()) for f in fields],
        F.col("unparsed_values").cast("bigint").alias("unparsed_values"),
    )


def duplicate_claim_detection(silver_claims: DataFrame) -> DataFrame:
    """Different current claims for one patient, provider, service date and amount."""
    keys = ["datasource", "PatientID", "ProviderID", "ServiceDate", "ClaimAmount"]
    claims = current_claims(silver_claims).withColumn("ClaimAmount", F.trim(F.col("ClaimAmount")))
    for k in keys:
        claims = claims.where(F.col(k).isNotNull())
    ids = claims.select(*keys, "ClaimID").where(F.col("ClaimID").isNotNull()).distinct()
    groups = ids.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sort_array(F.collect_list("ClaimID")).alias("claim_ids")
    )
    return groups.where(F.col("claim_count") >= 2)


# --- providers and patients ------------------------------------------------------------

def _name(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def provider_npi_reconciliation(dim_provider: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """Each provider's registry number: found in the registry dimension, and whether the names agree."""
    providers = dim_provider.select("ProviderID", "NPI", "FirstName", "LastName").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    registry = dim_npi.select(
        F.col("npi_id").alias("_npi"),
        _name("first_name").alias("_rf"),
        _name("last_name").alias("_rl"),
    ).distinct()
    joined = providers.join(registry, F.col("NPI").cast("string") == F.col("_npi"), "left")
    agrees = (
        (F.col("_rf") != "") & (F.col("_rl") != "")
        & (_name("FirstName") == F.col("_rf")) & (_name("LastName") == F.col("_rl"))
    )
    per_row = joined.groupBy("_row", "ProviderID", "NPI").agg(
        F.max(F.col("_npi").isNotNull()).alias("npi_found"),
        F.max(F.coalesce(agrees, F.lit(False))).alias("_any"),
    )
    return per_row.select(
        "ProviderID", "NPI", "npi_found", F.when(F.col("npi_found"), F.col("_any")).alias("name_match")
    )


def cross_hospital_patient_links(dim_patient: DataFrame) -> DataFrame:
    """Pairs of a hospital-A and a hospital-B patient with equal SSN (spaces and dashes removed) and birth date."""
    ssn = F.regexp_replace(F.col("ssn"), "[ -]", "")

    def side(source: str, tag: str) -> DataFrame:
        rows = dim_patient.where(F.col("datasource") == source).select(
            F.col("patient_key").alias(f"patient_key_{tag}"),
            F.col("src_patientid").alias(f"raw_{tag}"),
            ssn.alias(f"ssn_{tag}"),
            F.col("dob").alias(f"dob_{tag}"),
        )
        return rows.where((F.col(f"ssn_{tag}") != "") & F.col(f"dob_{tag}").isNotNull())

    a, b = side("hos-a", "a"), side("hos-b", "b")
    pairs = a.join(b, (F.col("ssn_a") == F.col("ssn_b")) & (F.col("dob_a") == F.col("dob_b")), "inner")
    return pairs.select(
        "patient_key_a", "patient_key_b", F.coalesce(F.col("raw_a") == F.col("raw_b"), F.lit(False)).alias("same_raw_id")
    )


# --- lines of business, chapters, outliers ------------------------------------------------

def payor_collection_performance(silver_transactions: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Twelve-month collections per line of business and payor, from current clean lines."""
    lines = trailing_months(current_clean_rows(silver_transactions), months, as_of)
    lines = lines.withColumn("lag", days_between("ServiceDate", "PaidDate"))
    paid = F.col("PaidDate").isNotNull()
    agg = lines.groupBy("LineOfBusiness", "PayorID").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(money("Amount")).alias("billed"),
        F.sum(F.coalesce(money("PaidAmount"), _zero())).alias("collected"),
        F.count_if(paid_within(30)).alias("n30"),
        F.sum(F.when(paid, F.col("lag"))).alias("lag_sum"),
        F.count_if(paid).alias("paid_n"),
    )
    return agg.select(
        "LineOfBusiness", "PayorID", "line_count",
        F.col("billed").cast("double").alias("total_billed"),
        F.col("collected").cast("double").alias("total_collected"),
        ratio_half_up(F.col("collected") * 100, F.col("billed"), 2).alias("collection_rate"),
        ratio_half_up(F.col("n30") * 100, F.col("line_count"), 2).alias("pct_collected_30_days"),
        ratio_half_up(F.col("lag_sum"), F.col("paid_n"), 1).alias("avg_collection_days"),
    )


UNCLASSIFIED = "Unclassified"


def code_chapters(nodes: DataFrame, root_url: str | None = None) -> DataFrame:
    """Each code carried by a node under a chapter (a child of the root), with that chapter's title.

    A code under several chapters keeps the chapter with the smallest title.
    """
    root = root_url or find_root_url(nodes)
    paths = reachable_paths(nodes, root).where(F.col("depth") >= 1)
    with_chapter = paths.select("url", F.col("path")[1].alias("chapter_url"))
    titles = nodes.select(F.col("url").alias("chapter_url"), F.col("title").getField("@value").alias("chapter"))
    coded = nodes.where(F.col("code").isNotNull()).select("url", "code")
    return (
        with_chapter.join(coded, "url")
        .join(titles, "chapter_url")
        .groupBy("code")
        .agg(F.min("chapter").alias("chapter"))
    )


def icd_chapter_rollup(fact: DataFrame, nodes: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Twelve months of billing per diagnosis chapter; codes under no chapter are 'Unclassified'."""
    lines = trailing_months(fact, months, as_of)
    chapters = code_chapters(nodes)
    joined = lines.join(chapters, F.col("ICDCode") == F.col("code"), "left")
    return joined.groupBy(F.coalesce(F.col("chapter"), F.lit(UNCLASSIFIED)).alias("chapter")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(money("Amount")).cast("double").alias("total_billed"),
        F.sum(F.coalesce(money("PaidAmount"), _zero())).cast("double").alias("total_collected"),
    )


def _exact_median(values: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Median per group (mean of the two middle values for an even count).

    Values are first counted per (group, value), so a group's work is over its
    distinct values; a running count over them, sorted, finds the middle.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    run = counts.select(
        group, value, "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    # Middle positions (1-based): lo = (n+1) div 2, hi = n div 2 + 1.
    lo = F.call_function("div", F.col("_n") + 1, F.lit(2))
    hi = F.call_function("div", F.col("_n"), F.lit(2)) + 1

    def covers(pos: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < pos) & (F.col("_cum") >= pos)

    picked = run.groupBy(group).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"), F.max(F.when(covers(hi), F.col(value))).alias("_hi")
    )
    return picked.select(group, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


ROBUST_SCALE = 1.4826
ROBUST_CUTOFF = 3.5


def billed_amount_outliers(fact: DataFrame, cutoff: float = ROBUST_CUTOFF) -> DataFrame:
    """Lines whose amount is far from its procedure code's median, by the robust (MAD) z-score.

    Lines without a code are held against each other.
    """
    code = F.coalesce("ProcedureCode", F.lit("")).alias("ProcedureCode")
    lines = fact.where(F.col("Amount").isNotNull()).select("TransactionID", code, "Amount")
    med = _exact_median(lines, "ProcedureCode", "Amount", "median_amount")
    with_med = lines.join(med, "ProcedureCode", "inner")
    dev = with_med.select("ProcedureCode", F.abs(F.col("Amount") - F.col("median_amount")).alias("dev"))
    mad = _exact_median(dev, "ProcedureCode", "dev", "mad").where(F.col("mad") > 0)
    scored = with_med.join(mad, "ProcedureCode", "inner").withColumn(
        "robust_z", (F.col("Amount") - F.col("median_amount")) / (F.lit(ROBUST_SCALE) * F.col("mad"))
    )
    return scored.where(F.abs(F.col("robust_z")) > cutoff).select(
        "TransactionID", F.nullif("ProcedureCode", F.lit("")).alias("ProcedureCode"), "Amount", "median_amount", "robust_z"
    )


def top_procedure_codes(fact: DataFrame, dim_cpt_code: DataFrame, as_of: date, k: int = 20, months: int = 12) -> DataFrame:
    """The ``k`` procedure codes with the most billed over the last ``months``."""
    lines = trailing_months(fact, months, as_of).where(F.col("ProcedureCode").isNotNull())
    agg = lines.groupBy("ProcedureCode").agg(
        F.sum(money("Amount")).alias("billed"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce(money("PaidAmount"), _zero())).alias("collected"),
    )
    top = agg.orderBy(F.col("billed").desc_nulls_last(), F.col("ProcedureCode").asc()).limit(k)
    descriptions = dim_cpt_code.groupBy(F.col("cpt_codes").alias("ProcedureCode")).agg(
        F.min("procedure_code_descriptions").alias("procedure_code_descriptions")
    )
    ranked = top.join(descriptions, "ProcedureCode", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("billed").desc_nulls_last(), F.col("ProcedureCode").asc())).cast("int"),
    )
    return ranked.select(
        "rank", "ProcedureCode", "procedure_code_descriptions", "line_count",
        F.col("billed").cast("double").alias("total_billed"),
        F.col("collected").cast("double").alias("total_collected"),
    ).orderBy("rank")


# --- approximate aggregates ------------------------------------------------------------

def approx_distinct_patients_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct patients per hospital and service month (HyperLogLog++)."""
    return fact.groupBy("datasource", F.date_format("ServiceDate", "yyyy-MM").alias("service_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("FK_PatientID", rsd).cast("double").alias("approx_patients"),
    )


def approx_payment_lag_quantiles(fact: DataFrame, as_of: date, months: int = 12, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th-percentile days to payment per department (rank error 1/accuracy)."""
    lines = trailing_months(fact, months, as_of).where(F.col("PaidDate").isNotNull())
    lag = days_between("ServiceDate", "PaidDate")
    return lines.groupBy("FK_DeptID").agg(
        F.count(F.lit(1)).alias("paid_lines"),
        F.percentile_approx(lag, 0.5, accuracy).cast("int").alias("p50_lag"),
        F.percentile_approx(lag, 0.9, accuracy).cast("int").alias("p90_lag"),
    )
