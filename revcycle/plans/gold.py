"""Gold star: one transaction fact and its dimensions, current state only.

Each builder is a pure function of silver tables; :mod:`revcycle.plans.refresh`
publishes them as new table versions so readers never see an empty table.
Fact keys are computed from the line, not looked up, so they may match no
dimension row; :mod:`revcycle.plans.checks` reports such keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions import source_scoped_key
from revcycle.functions.keys import prefixed_key_sql, scoped_key_sql
from revcycle.operators.quality import current_clean_rows


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    """Current, clean patient versions under lower-case names; personal data unmasked."""
    rows = current_clean_rows(silver_patients)
    names = ["Patient_Key", "SRC_PatientID", "FirstName", "LastName", "MiddleName", "SSN",
             "PhoneNumber", "Gender", "DOB", "Address", "datasource"]
    return rows.select(*[F.col(c).alias(c.lower()) for c in names])


def dim_provider(silver_providers: DataFrame) -> DataFrame:
    """Clean provider rows with source-scoped department keys."""
    rows = current_clean_rows(silver_providers)
    return rows.select(
        "ProviderID", "FirstName", "LastName",
        source_scoped_key("DeptID").alias("DeptID"),
        "NPI", "datasource",
    )


def dim_department(silver_departments: DataFrame) -> DataFrame:
    """Distinct clean department rows; names are not trimmed, ids not forced unique."""
    return current_clean_rows(silver_departments).select("Dept_Id", "SRC_Dept_Id", "Name", "datasource").distinct()


def dim_cpt_code(silver_cpt: DataFrame, run_ts: datetime) -> DataFrame:
    rows = current_clean_rows(silver_cpt)
    return rows.select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        F.lit(run_ts).cast("timestamp").alias("refreshed_at"),
    )


def dim_icd(silver_icd: DataFrame, run_ts: datetime) -> DataFrame:
    rows = silver_icd.where(F.col("is_current_flag"))
    return rows.select("icd_code", "icd_code_type", "code_description").distinct().withColumn(
        "refreshed_at", F.lit(run_ts).cast("timestamp")
    )


def dim_npi(silver_npi: DataFrame, run_ts: datetime) -> DataFrame:
    rows = silver_npi.where(F.col("is_current_flag"))
    return rows.select(
        "npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated",
        F.lit(run_ts).cast("timestamp").alias("refreshed_at"),
    )


FACT_COLUMNS = [
    "TransactionID", "SRC_TransactionID", "EncounterID", "FK_PatientID", "FK_ProviderID", "FK_DeptID",
    "ICDCode", "ProcedureCode", "VisitType", "ServiceDate", "PaidDate", "Amount", "PaidAmount",
    "AmountType", "ClaimID", "datasource", "refreshed_at",
]


def fact_transactions(silver_transactions: DataFrame, run_ts: datetime) -> DataFrame:
    """Current, clean billing lines with computed keys to the patient, provider and department."""
    rows = current_clean_rows(silver_transactions)
    return rows.selectExpr(
        "TransactionID", "SRC_TransactionID", "EncounterID",
        f"{scoped_key_sql('PatientID')} AS FK_PatientID",
        f"{prefixed_key_sql('ProviderID')} AS FK_ProviderID",
        f"{scoped_key_sql('DeptID')} AS FK_DeptID",
        "ICDCode",
        "CAST(ProcedureCode AS string) AS ProcedureCode",
        "VisitType", "ServiceDate", "PaidDate", "Amount", "PaidAmount", "AmountType", "ClaimID", "datasource",
    ).withColumn("refreshed_at", F.lit(run_ts).cast("timestamp"))


#: Column names and types of every gold table, as declared in the catalog.
GOLD_TABLES = {
    "dim_patient": (
        "patient_key string, src_patientid string, firstname string, lastname string, middlename string, ssn string, "
        "phonenumber string, gender string, dob date, address string, datasource string"
    ),
    "dim_provider": "ProviderID string, FirstName string, LastName string, DeptID string, NPI bigint, datasource string",
    "dim_department": "Dept_Id string, SRC_Dept_Id string, Name string, datasource string",
    "dim_cpt_code": (
        "cpt_codes string, procedure_code_category string, procedure_code_descriptions string, code_status string, refreshed_at timestamp"
    ),
    "dim_icd": "icd_code string, icd_code_type string, code_description string, refreshed_at timestamp",
    "dim_npi": (
        "npi_id string, first_name string, last_name string, position string, organisation_name string, "
        "last_updated string, refreshed_at timestamp"
    ),
    "fact_transactions": (
        "TransactionID string, SRC_TransactionID string, EncounterID string, FK_PatientID string, FK_ProviderID string, "
        "FK_DeptID string, ICDCode string, ProcedureCode string, VisitType string, ServiceDate date, PaidDate date, "
        "Amount double, PaidAmount double, AmountType string, ClaimID string, datasource string, refreshed_at timestamp"
    ),
}
