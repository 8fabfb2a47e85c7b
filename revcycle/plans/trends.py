"""How payors, denials, billing delay, source quality and registry records develop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from revcycle.functions import days_between, money, ratio_half_up, source_scoped_key
from revcycle.functions.measures import ratio_sql
from revcycle.functions.parsing import utc_date
from revcycle.operators.quality import FLAG, current_clean_rows
from revcycle.operators.versions import latest_per_key
from revcycle.plans.ingest import PERSON_TYPE
from revcycle.plans.silver import HistorySpec


def payor_mix_trend(silver_transactions: DataFrame) -> DataFrame:
    """Each month's billed and collected amounts per line of business, and their shares of the month."""
    sums = (
        current_clean_rows(silver_transactions)
        .groupBy(F.date_format("ServiceDate", "yyyy-MM").alias("service_month"), "LineOfBusiness")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(money("Amount")).alias("billed"),
            F.sum(F.coalesce(money("PaidAmount"), F.lit(0).cast("decimal(18,4)"))).alias("collected"),
        )
    )
    month = Window.partitionBy("service_month")
    sums = sums.withColumns({f"month_{c}": F.sum(c).over(month) for c in ("billed", "collected")})
    return sums.selectExpr(
        "service_month",
        "LineOfBusiness",
        "line_count",
        "CAST(billed AS double) AS total_billed",
        "CAST(collected AS double) AS total_collected",
        f"{ratio_sql('billed * 100', 'month_billed', 2)} AS billed_share",
        f"{ratio_sql('collected * 100', 'month_collected', 2)} AS collected_share",
    )


def _with_department_name(groups: DataFrame, dim_department: DataFrame, key: Column) -> DataFrame:
    """Add ``department_name``: the smallest name under the group's department key."""
    names = dim_department.groupBy(F.col("Dept_Id").alias("_dept")).agg(F.min("Name").alias("department_name"))
    return groups.join(names, key == F.col("_dept"), "left")


def denial_reasons_by_department(silver_claims: DataFrame, fact: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Claims, denials and rejections per hospital, department and procedure code.

    A claim counts once under each procedure code of its billing lines, or under
    no code when its lines have none.
    """
    codes = (
        fact.where("ProcedureCode IS NOT NULL AND ClaimID IS NOT NULL")
        .select(F.col("ClaimID").alias("_claim"), F.col("datasource").alias("_source"), "ProcedureCode")
        .distinct()
    )
    claims = current_clean_rows(silver_claims).select("SRC_ClaimID", "datasource", "DeptID", F.lower(F.trim("ClaimStatus")).alias("status"))
    of_claim = (F.col("SRC_ClaimID") == F.col("_claim")) & (F.col("datasource") == F.col("_source"))
    groups = (
        claims.join(codes, of_claim, "left")
        .groupBy("datasource", "DeptID", "ProcedureCode")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(F.col("status") == "denied").alias("denied_count"),
            F.count_if(F.col("status") == "rejected").alias("rejected_count"),
        )
    )
    lost = F.col("denied_count") + F.col("rejected_count")
    return _with_department_name(groups, dim_department, source_scoped_key("DeptID")).select(
        "datasource", "DeptID", "department_name", "ProcedureCode", "claim_count", "denied_count", "rejected_count",
        ratio_half_up(lost * 100, F.col("claim_count"), 2).alias("denial_rate"),
    )


def encounter_to_claim_lag(silver_encounters: DataFrame, silver_claims: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Days from encounters to their first claim per hospital and department, with encounters never billed."""
    submitted = (
        current_clean_rows(silver_claims)
        .where("EncounterID IS NOT NULL AND ClaimDate IS NOT NULL")
        .groupBy(F.col("EncounterID").alias("_encounter"), F.col("datasource").alias("_source"))
        .agg(F.min("ClaimDate").alias("submitted"))
    )
    encounters = current_clean_rows(silver_encounters).select("SRC_EncounterID", "datasource", "DepartmentID", "EncounterDate")
    of_encounter = (F.col("SRC_EncounterID") == F.col("_encounter")) & (F.col("datasource") == F.col("_source"))
    groups = (
        encounters.join(submitted, of_encounter, "left")
        .withColumn("lag", days_between("EncounterDate", "submitted"))
        .groupBy("datasource", "DepartmentID")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count("submitted").alias("submitted_count"),
            F.sum("lag").alias("_days"),
            F.count("lag").alias("_lags"),
            F.median("lag").alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return _with_department_name(groups, dim_department, source_scoped_key("DepartmentID")).select(
        "datasource", "DepartmentID", "department_name", "encounter_count", "submitted_count",
        ratio_half_up(F.col("_days"), F.col("_lags"), 1).alias("avg_lag_days"), "median_lag_days", "max_lag_days",
    )


# --- source quality ------------------------------------------------------------------

#: Stands for a missing load day while versions are grouped.
_NO_DAY = date(9999, 12, 31)


def daily_versions(spec: HistorySpec, raw: DataFrame) -> DataFrame:
    """``load_day``, ``datasource`` and flag of the rows that loads of one day each would store."""
    staged = spec.stage(raw)
    is_date = staged.schema["SRC_ModifiedDate"].dataType == DateType()
    day = F.col("SRC_ModifiedDate") if is_date else utc_date("SRC_ModifiedDate")
    staged = staged.withColumn("load_day", F.coalesce(day, F.lit(_NO_DAY)))
    keyed = latest_per_key(staged, [spec.key, "load_day"], spec.order, spec.tie_columns)
    rows = keyed.unionByName(staged.where(F.col(spec.key).isNull()).dropDuplicates())
    return rows.select(F.nullif("load_day", F.lit(_NO_DAY)).alias("load_day"), "datasource", FLAG)


def quarantine_trend(loaded_daily: dict[str, DataFrame], reloaded: dict[str, DataFrame]) -> DataFrame:
    """Rows and quarantined rows per silver table, hospital and load day.

    ``loaded_daily`` holds :func:`daily_versions` by table name, ``reloaded``
    the silver tables that every load replaces; those have no load day.
    """
    whole = {name: rows.select(F.lit(None).cast("date").alias("load_day"), "datasource", FLAG) for name, rows in reloaded.items()}
    counted = [
        rows.groupBy(F.lit(name).alias("silver_table"), "datasource", "load_day").agg(
            F.count("*").alias("row_count"), F.count_if(F.col(FLAG)).alias("quarantined_count")
        )
        for name, rows in (loaded_daily | whole).items()
    ]
    result = counted[0]
    for more in counted[1:]:
        result = result.unionByName(more)
    return result


# --- registry records ------------------------------------------------------------------

def _text_set(entries: str, fields: list[str], flags: tuple[str, ...] = ()) -> Column:
    """A list of structs as a sorted set; missing text is empty, a missing flag false."""

    def entry(e: Column) -> Column:
        texts = [F.coalesce(e[f], F.lit("")).alias(f) for f in fields]
        return F.struct(*texts, *[F.coalesce(e[f], F.lit(False)).alias(f) for f in flags])

    known = F.filter(entries, lambda e: e.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(F.transform(known, entry))), F.array())


def provider_registry_drift(extracts: DataFrame) -> DataFrame:
    """Registry numbers whose name, taxonomy or address differs from the extract that held them before."""
    person = F.coalesce(F.col("enumeration_type") == PERSON_TYPE, F.lit(False))

    def basic(field: str) -> Column:
        return F.coalesce(F.col("basic")[field], F.lit(""))

    names = F.struct(
        F.when(person, basic("first_name")).otherwise(basic("authorized_official_first_name")).alias("first"),
        F.when(person, basic("last_name")).otherwise(basic("authorized_official_last_name")).alias("last"),
        basic("organization_name").alias("organisation"),
    )
    record = F.struct(
        "record_id",
        names.alias("name"),
        _text_set("taxonomies", ["code"], ("primary",)).alias("taxonomy"),
        _text_set("addresses", ["address_purpose", "address_1", "address_2", "city", "postal_code"]).alias("address"),
    )
    records = extracts.where("number IS NOT NULL AND extract_date IS NOT NULL").groupBy("number", "extract_date").agg(F.max(record).alias("now"))
    order = Window.partitionBy("number").orderBy("extract_date")
    pairs = records.withColumns({"before": F.lag("now").over(order), "previous_extract": F.lag("extract_date").over(order)})
    changed = {f"{part}_changed": F.col(f"now.{part}") != F.col(f"before.{part}") for part in ("name", "taxonomy", "address")}
    return (
        pairs.where("before IS NOT NULL")
        .select(F.col("number").alias("npi_id"), "previous_extract", "extract_date", *[c.alias(n) for n, c in changed.items()])
        .where(" OR ".join(changed))
    )


# --- why collections changed -----------------------------------------------------------

SETTLE_DAYS = 90


def collection_change_drivers(fact: DataFrame, dim_department: DataFrame, as_of: date, months: int = 12, settle_days: int = SETTLE_DAYS) -> DataFrame:
    """Why each department collected more or less than in the period before, by visit type.

    Compares the lines of the last ``months`` months with those of as many
    months before.  Both count only what was paid within ``settle_days`` of the
    service, and the later period ends that long before ``as_of``, so that young
    lines don't look like bad payers.  The change is the sum of four effects:

    * volume: the hospital bills more lines in all,
    * mix: this group's share of the lines changed (all of it for a new group),
    * price: a line bills more than before,
    * rate: more of what is billed gets paid.
    """
    end = F.date_sub(F.lit(as_of), settle_days)
    recent = F.col("ServiceDate") > F.add_months(end, -months)
    lines = fact.where((F.col("ServiceDate") > F.add_months(end, -2 * months)) & (F.col("ServiceDate") <= end))
    in_time = days_between("ServiceDate", "PaidDate") <= settle_days

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))

    groups = lines.groupBy("datasource", "FK_DeptID", "VisitType").agg(*[
        value.alias(f"{name}_{period}")
        for period, within in (("before", ~recent), ("after", recent))
        for name, value in (
            ("lines", F.count_if(within)),
            ("billed", total(F.when(within, money("Amount")))),
            ("collected", total(F.when(within & in_time, money("PaidAmount")))),
        )
    ])
    hospital = Window.partitionBy("datasource")
    before, after = F.col("collected_before"), F.col("collected_after")
    growth = F.sum("lines_after").over(hospital) / F.nullif(F.sum("lines_before").over(hospital), F.lit(0)) - 1
    # What the later lines would have brought at the earlier yield of a line, and of a billed dollar.
    by_line = F.coalesce(F.col("lines_after") * before / F.nullif("lines_before", F.lit(0)), after)
    by_dollar = F.coalesce(F.col("billed_after") * before / F.nullif("billed_before", F.lit(0.0)), F.col("by_line"))
    effects = groups.withColumn("volume_effect", F.coalesce(growth * before, F.lit(0.0))).withColumn("by_line", by_line).withColumn("by_dollar", by_dollar)
    effects = effects.select(
        "datasource", "FK_DeptID", "VisitType", "lines_before", "lines_after", "collected_before", "collected_after", "volume_effect",
        (F.col("by_line") - before - F.col("volume_effect")).alias("mix_effect"),
        (F.col("by_dollar") - F.col("by_line")).alias("price_effect"),
        (after - F.col("by_dollar")).alias("rate_effect"),
    )
    return _with_department_name(effects, dim_department, F.col("FK_DeptID")).drop("_dept")
