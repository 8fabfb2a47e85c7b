"""Entry points: ``job(spark, data_dir)`` runs one plan over the raw tables in a folder.

``data_dir`` holds one Parquet table per raw input (``emr_transactions.parquet``
and so on).  Report dates default to the extract cut-off ``DEFAULT_AS_OF`` and
run stamps to ``DEFAULT_RUN_TS``, so repeated runs give identical results.
Jobs that publish tables write to a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.  Reports and analyses
derive the star from the raw tables unless ``star`` gives them a published one.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.models import cash_forecast, identity, propensity
from revcycle.plans import analytics, archives, care, checks, deidentified, gold, ingest, ingest_runs, payments, profile, reach, registry, replay, reports, silver, trends
from revcycle.plans.refresh import end_to_end_refresh_run, incremental_refresh_run, silver_gold_refresh_run
from revcycle.plans.star import DEFAULT_AS_OF, DEFAULT_RUN_TS, PublishedStar, RawStar, Star
from revcycle.session import new_workspace
from revcycle.sources import catalog, store
from revcycle.sources.tables import BRONZE_TABLES, read_table
from revcycle.streaming import jobs as streaming_jobs


def _star(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, as_of: date = DEFAULT_AS_OF) -> RawStar:
    return RawStar(spark, data_dir, run_ts, as_of)


def _publish(df: DataFrame, label: str) -> DataFrame:
    """Write a job's table to a fresh shared folder and return it read back."""
    root = new_workspace(df.sparkSession, label)
    return store.publish(df, root, store.version_name(DEFAULT_RUN_TS))


# --- reports -----------------------------------------------------------------------

def collection_turnaround(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return reports.collection_turnaround(s.fact, s.dim_department, s.dim_provider, as_of)


def aged_receivables(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return reports.aged_receivables(s.fact, s.dim_department, as_of)


def monthly_collections(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return reports.monthly_collections((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def department_performance(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return reports.department_performance(s.fact, s.dim_department, as_of)


def provider_efficiency(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, min_rows: int = 10, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return reports.provider_efficiency(s.fact, s.dim_provider, s.dim_department, as_of, min_rows)


def payment_status_mix(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return reports.payment_status_mix(s.fact, s.dim_cpt_code, s.dim_department, as_of)


def cash_flow_projection(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return reports.cash_flow_projection((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def kpi_summary(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return reports.kpi_summary((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def payment_lag_histogram(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return reports.payment_lag_histogram((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


REPORTS = [
    collection_turnaround, aged_receivables, monthly_collections, department_performance, provider_efficiency,
    payment_status_mix, cash_flow_projection, kpi_summary, payment_lag_histogram,
]


def published_star_reports(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, root: str | None = None, run_ts: datetime | None = None
) -> DataFrame:
    """Publish the star once, write all nine reports from it, and list their figures.

    Every run publishes new versions under ``root``.  To finish an interrupted
    run without writing its tables again, pass that run's ``run_ts`` and ``as_of``.
    """
    root = root or new_workspace(spark, "reports")
    run_ts = run_ts or datetime.now(timezone.utc)
    raw, version = _star(spark, data_dir, run_ts, as_of), f"{store.version_name(run_ts)}-{as_of:%Y%m%d}"
    tables = {"fact": "fact_transactions"} | {n: n for n in ("dim_department", "dim_provider", "dim_cpt_code", "dim_icd")}
    star = SimpleNamespace(**{name: store.publish(getattr(raw, name), f"{root}/gold/{table}", version) for name, table in tables.items()})
    figures = []
    for report in REPORTS:
        name = report.__name__
        written = store.publish(report(spark, data_dir, as_of, star=star), f"{root}/reports/{name}", version, files=1)
        figures.append(reports.figures(written, name, ["Provider", "Department"] if name == "provider_efficiency" else written.columns[:1]))
    return reduce(DataFrame.unionByName, figures)


# --- silver --------------------------------------------------------------------------

def silver_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_departments, "silver_departments")


def silver_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_providers, "silver_providers")


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_patients, "silver_patients")


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_encounters, "silver_encounters")


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_transactions, "silver_transactions")


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_claims, "silver_claims")


def silver_cpt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_cpt_codes, "silver_cpt_codes")


def silver_icd_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_icd_codes, "silver_icd_codes")


def silver_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).silver_npi, "silver_npi")


def icd_upsert_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.icd_upsert_as_written(None, _star(spark, data_dir).icd_extract)


def scd2_deferred_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    run_ts1: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
    run_ts2: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Patients before ``cutoff`` as a first history, then the rest merged without replacements."""
    hosa, hosb = read_table(spark, data_dir, "patients_hosa"), read_table(spark, data_dir, "patients_hosb")
    first = silver.silver_patients(
        None, hosa.where(F.col("ModifiedDate") < cutoff), hosb.where(F.col("Updated_Date") < cutoff), run_ts1
    )
    return silver.silver_patients(
        first,
        hosa.where(F.col("ModifiedDate") >= cutoff),
        hosb.where(F.col("Updated_Date") >= cutoff),
        run_ts2,
        replace_changed=False,
    )


# --- gold ------------------------------------------------------------------------------

def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_patient, "dim_patient")


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_provider, "dim_provider")


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_department, "dim_department")


def dim_cpt_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_cpt_code, "dim_cpt_code")


def dim_icd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_icd, "dim_icd")


def dim_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).dim_npi, "dim_npi")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_star(spark, data_dir).fact, "fact_transactions")


def _publish_named_star(spark: SparkSession, data_dir: str, root: str | None, run_ts: datetime) -> None:
    """Replace the seven gold tables of the catalog, creating those that are absent."""
    root, star = root or new_workspace(spark, "named_tables"), _star(spark, data_dir, run_ts)
    version = f"{store.version_name(datetime.now(timezone.utc))}-{uuid.uuid4().hex[:8]}"
    for name, columns in gold.GOLD_TABLES.items():
        catalog.publish_table(getattr(star, "fact" if name == "fact_transactions" else name), f"gold.{name}", columns, root, version)


def gold_named_tables(spark: SparkSession, data_dir: str, root: str | None = None, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish the star as tables of the schema ``gold`` and describe their columns, read back by name."""
    _publish_named_star(spark, data_dir, root, run_ts)
    described = [row for name in gold.GOLD_TABLES for row in catalog.describe_table(spark, f"gold.{name}")]
    return spark.createDataFrame(described, COLUMN_DESCRIPTION)


COLUMN_DESCRIPTION = "table_name string, position int, column_name string, column_type string, row_count long, null_count long"

BILLED_BY_CATEGORY = """
SELECT f.datasource, c.procedure_code_category, count(*) AS line_count,
    CAST(sum(CAST(f.Amount AS decimal(18,4))) AS double) AS total_billed,
    CAST(sum(CAST(coalesce(f.PaidAmount, 0) AS decimal(18,4))) AS double) AS total_collected
FROM fact_transactions f LEFT JOIN dim_cpt_code c ON c.cpt_codes = f.ProcedureCode
GROUP BY f.datasource, c.procedure_code_category
"""


def star_sql_question(spark: SparkSession, data_dir: str, question: str = BILLED_BY_CATEGORY, root: str | None = None) -> DataFrame:
    """Answer one SQL SELECT over the published star; by default what each hospital bills and collects per procedure category.

    The question names the gold tables without their schema.
    """
    _publish_named_star(spark, data_dir, root, DEFAULT_RUN_TS)
    return catalog.ask(spark, question, "gold", list(gold.GOLD_TABLES))


def silver_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_gold_refresh_run(spark, data_dir, new_workspace(spark, "refresh"), DEFAULT_RUN_TS, DEFAULT_AS_OF)


def incremental_silver_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 6, 1),
    run_ts1: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc),
    run_ts2: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Load once, then merge a later batch into the stored tables: rows of each table before and after."""
    return incremental_refresh_run(spark, data_dir, new_workspace(spark, "incremental"), cutoff, run_ts1, run_ts2, DEFAULT_AS_OF)


def rebuild_from_archives(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = (date(2026, 4, 1), date(2026, 5, 1), date(2026, 6, 1)), root: str | None = None
) -> DataFrame:
    """Load in parts, archiving each bronze load; rebuild all tables from the archives and compare them with the live ones."""
    return archives.rebuild_from_archives_run(spark, data_dir, root or new_workspace(spark, "archives"), cuts, DEFAULT_RUN_TS, DEFAULT_AS_OF)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_to_end_refresh_run(spark, data_dir, new_workspace(spark, "end_to_end"), DEFAULT_RUN_TS, DEFAULT_AS_OF)


# --- ingestion -----------------------------------------------------------------------------

def active_load_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.active_load_configs(read_table(spark, data_dir, "load_config"))


def last_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.last_watermarks(read_table(spark, data_dir, "load_config"), read_table(spark, data_dir, "load_audit"))


def emr_incremental_extract(spark: SparkSession, data_dir: str, source: str = "hos-a", since: date = date(2026, 1, 1)) -> DataFrame:
    return ingest.emr_incremental_extract(read_table(spark, data_dir, "emr_transactions"), source, since)


def claims_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(ingest.claims_landing_to_bronze(read_table(spark, data_dir, "claims_landing")), "bronze_claims")


def cpt_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(ingest.cpt_landing_to_bronze(read_table(spark, data_dir, "cpt_landing")), "bronze_cpt_codes")


def icd_code_extract(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _publish(ingest.icd_code_extract(read_table(spark, data_dir, "icd_nodes"), as_of), "bronze_icd_codes")


def npi_registry_extract(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _publish(ingest.npi_registry_extract(read_table(spark, data_dir, "npi_responses"), as_of), "bronze_npi")


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rows_per_source(_star(spark, data_dir).bronze_claims)


def emr_config_driven_load(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    return ingest_runs.config_driven_load_run(spark, data_dir, root or new_workspace(spark, "emr_load"), run_ts)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, stop_after: int = 4, root: str | None = None
) -> DataFrame:
    """A load whose sources are lost after ``stop_after`` tables, then started again with the same stamp."""
    root = root or new_workspace(spark, "emr_load_resumed")
    tables = active_load_configs(spark, data_dir).select("datasource", "tablename").distinct().orderBy("datasource", "tablename")
    reached = {tuple(r) for r in tables.collect()[:stop_after]}
    read = ingest_runs.folder_source_reader(spark, data_dir)

    def read_until_lost(datasource: str, tablename: str) -> DataFrame:
        if (datasource, tablename) not in reached:
            raise ConnectionError("source lost")
        return read(datasource, tablename)

    ingest_runs.config_driven_load_run(spark, data_dir, root, run_ts, read_until_lost)
    return ingest_runs.config_driven_load_run(spark, data_dir, root, run_ts)


def audit_table_reset(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    return ingest_runs.audit_reset_run(spark, data_dir, root or new_workspace(spark, "audit"), run_ts)


def archive_snapshot(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/emr_transactions.parquet"
    archived = store.archive_table(spark, path, new_workspace(spark, "archive"), "emr_transactions", run_ts)
    if archived is None:
        return spark.createDataFrame([], ingest.TRANSACTIONS_EXTRACT)
    return archived


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.latest_version_per_key(read_table(spark, data_dir, "emr_transactions"))


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return read_table(spark, data_dir, "emr_transactions").limit(n)


# --- checks ----------------------------------------------------------------------------------

def quarantine_review(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    staged = silver.staged_patients(read_table(spark, data_dir, "patients_hosa"), read_table(spark, data_dir, "patients_hosb"), source)
    return silver.quarantine_review(staged)


def change_detection_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.change_detection_comparison(read_table(spark, data_dir, "emr_transactions"))


def gold_key_integrity_check(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return checks.gold_key_integrity_check(s.fact, s.dim_patient, s.dim_provider, s.dim_department)


def orphan_references_check(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return checks.orphan_references_check(
        s.fact, s.silver_encounters, s.dim_patient, s.dim_provider, s.dim_department, s.dim_cpt_code, s.dim_icd, s.silver_claims
    )


def patient_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hosa, hosb = read_table(spark, data_dir, "patients_hosa"), read_table(spark, data_dir, "patients_hosb")
    return replay.patient_version_counts(replay.replay_patients(hosa, hosb))


def encounter_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.encounter_version_counts(replay.replay_encounters(read_table(spark, data_dir, "emr_encounters")))


def transaction_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(replay.replay_transactions(read_table(spark, data_dir, "emr_transactions")), "transaction_history")


# --- analytics ---------------------------------------------------------------------------------

def month_end_ar_snapshots(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return analytics.month_end_ar_snapshots((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def claim_transaction_reconciliation(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return analytics.claim_transaction_reconciliation(s.silver_claims, s.fact)


def denial_rate_by_payor(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.denial_rate_by_payor((star or _star(spark, data_dir)).silver_claims)


def patient_responsibility_summary(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.patient_responsibility_summary((star or _star(spark, data_dir)).silver_claims)


def provider_npi_reconciliation(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return analytics.provider_npi_reconciliation(s.dim_provider, s.dim_npi)


def cross_hospital_patient_links(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.cross_hospital_patient_links((star or _star(spark, data_dir)).dim_patient)


def payor_collection_performance(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return analytics.payor_collection_performance((star or _star(spark, data_dir, as_of=as_of)).silver_transactions, as_of)


def icd_chapter_rollup(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _star(spark, data_dir, as_of=as_of)
    return analytics.icd_chapter_rollup(s.fact, read_table(spark, data_dir, "icd_nodes"), as_of)


def duplicate_claim_detection(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.duplicate_claim_detection((star or _star(spark, data_dir)).silver_claims)


def billed_amount_outliers(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.billed_amount_outliers((star or _star(spark, data_dir)).fact)


def top_procedure_codes(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 20, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return analytics.top_procedure_codes(s.fact, s.dim_cpt_code, as_of, k)


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return analytics.approx_distinct_patients_by_month((star or _star(spark, data_dir)).fact)


def approx_payment_lag_quantiles(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return analytics.approx_payment_lag_quantiles((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def payor_mix_trend(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return trends.payor_mix_trend((star or _star(spark, data_dir)).silver_transactions)


def denial_reasons_by_department(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return trends.denial_reasons_by_department(s.silver_claims, s.fact, s.dim_department)


def encounter_to_claim_lag(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return trends.encounter_to_claim_lag(s.silver_encounters, s.silver_claims, s.dim_department)


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    patients = silver.conform_patients(s.raw("patients_hosa"), s.raw("patients_hosb"))
    daily = {
        "silver_patients": trends.daily_versions(silver.PATIENTS, patients),
        "silver_encounters": trends.daily_versions(silver.ENCOUNTERS, s.raw("emr_encounters")),
        "silver_transactions": trends.daily_versions(silver.TRANSACTIONS, s.raw("emr_transactions")),
        "silver_claims": trends.daily_versions(silver.CLAIMS, s.bronze_claims),
    }
    codes = s.silver_cpt_codes.where("is_current").withColumn("datasource", F.lit(None).cast("string"))
    return trends.quarantine_trend(
        daily, {"silver_departments": s.silver_departments, "silver_providers": s.silver_providers, "silver_cpt_codes": codes}
    )


def provider_registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.provider_registry_drift(read_table(spark, data_dir, "registry_extracts"))


def fact_as_known_on(spark: SparkSession, data_dir: str, known_on: date = date(2025, 12, 31)) -> DataFrame:
    """The transaction fact as it would have been published on a past date."""
    known = read_table(spark, data_dir, "emr_transactions").where(F.col("ModifiedDate") <= F.lit(known_on))
    return RawStar(spark, data_dir, reader=lambda name: known).fact.drop("refreshed_at")


def deidentified_transactions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, secret: str | None = None, star: Star | None = None
) -> DataFrame:
    """Billing lines without patient data.

    Tokens are the same in every run with one ``secret``.  Without one, a random
    secret is drawn, so tokens link lines within this result only.
    """
    s = star or _star(spark, data_dir, as_of=as_of)
    return deidentified.deidentified_transactions(s.fact, s.dim_patient, as_of, secret or secrets.token_hex(32))


# --- payments and care -------------------------------------------------------------------------

def payment_survival_curve(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return payments.payment_survival_curve((star or _star(spark, data_dir, as_of=as_of)).silver_transactions, as_of)


def accounts_receivable_days(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    return payments.accounts_receivable_days((star or _star(spark, data_dir, as_of=as_of)).fact, as_of)


def payment_allocation(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    return payments.payment_allocation((star or _star(spark, data_dir)).fact)


def payor_decision_times(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _star(spark, data_dir, as_of=as_of)
    return payments.payor_decision_times(s.silver_claims, silver.stage_claims(s.bronze_claims), as_of)


def episodes_of_care(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return care.episodes_of_care(s.silver_encounters, s.fact)


def procedure_bundles(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_confidence: float = 0.3, root: str | None = None, star: Star | None = None
) -> DataFrame:
    """Procedures billed together; encounters that lack an expected one are written to ``<root>/missing_codes``."""
    root, version = root or new_workspace(spark, "bundles"), store.version_name(datetime.now(timezone.utc))
    encounters = store.publish(care.encounter_codes((star or _star(spark, data_dir)).fact), f"{root}/encounter_codes", version)
    bundles = store.publish(care.procedure_bundles(encounters, min_share), f"{root}/bundles", version)
    store.publish(care.missing_codes(encounters, bundles, min_confidence), f"{root}/missing_codes", version)
    return bundles


def patient_reach_by_period(spark: SparkSession, data_dir: str, root: str | None = None, star: Star | None = None) -> DataFrame:
    """Distinct patients over every span of months, from monthly summaries stored under ``root``."""
    root, version = root or new_workspace(spark, "reach"), store.version_name(datetime.now(timezone.utc))
    sketches = reach.monthly_patient_sketches((star or _star(spark, data_dir)).fact)
    return reach.patient_reach_by_period(store.publish(sketches, f"{root}/monthly_patients", version))


def registry_record_at_service(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return registry.registry_record_at_service(s.fact, s.dim_provider, read_table(spark, data_dir, "registry_extracts"))


def return_visits(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return care.return_visits(_star(spark, data_dir, as_of=as_of).silver_encounters, as_of)


def collection_change_drivers(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir, as_of=as_of)
    return trends.collection_change_drivers(s.fact, s.dim_department, as_of)


def provider_name_match(spark: SparkSession, data_dir: str, star: Star | None = None) -> DataFrame:
    s = star or _star(spark, data_dir)
    return registry.provider_name_match(s.dim_provider, s.dim_npi)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile({name: read_table(spark, data_dir, name) for name in BRONZE_TABLES})


# --- streaming -------------------------------------------------------------------------------

def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def claims_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.claims_stream_ingest_run(spark, _path(data_dir, "claims_landing"), new_workspace(spark, "claims_stream"))


def transactions_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.transactions_stream_merge_run(
        spark, _path(data_dir, "emr_transactions"), new_workspace(spark, "transactions_stream")
    )


def streaming_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.streaming_daily_collections_run(
        spark, _path(data_dir, "emr_transactions"), new_workspace(spark, "daily_stream")
    )


# --- learned estimates ------------------------------------------------------------------------

def payment_propensity_model(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    lines = propensity.billed_lines(_star(spark, data_dir, as_of=as_of).silver_transactions)
    return propensity.payment_propensity(lines, as_of)


def learned_cash_flow_forecast(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return cash_forecast.learned_cash_flow_forecast(_star(spark, data_dir, as_of=as_of).fact, as_of)


def claim_denial_classifier(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    claims = _star(spark, data_dir, as_of=as_of).silver_claims
    return propensity.claim_denial_scores(analytics.current_claims(claims), as_of)


def patient_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = silver.staged_patients(read_table(spark, data_dir, "patients_hosa"), read_table(spark, data_dir, "patients_hosb"))
    return identity.patient_identity_resolution(staged)
