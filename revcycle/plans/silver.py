"""Silver jobs: conform the hospitals' extracts, flag bad rows, keep history.

Every history job follows one recipe, described by a :class:`HistorySpec`:
stage (rename, key, flag), keep the latest version per key in the batch, then
:func:`~revcycle.operators.history.scd2_merge` into the prior history.  The
snapshot tables (departments, providers) are reloaded in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.functions.keys import scoped_key_sql
from revcycle.functions.parsing import iso_date_sql, utc_midnight_sql
from revcycle.operators.history import AuditColumns, initial_history, scd2_merge, upsert_in_place
from revcycle.operators.quality import FLAG, quarantine_sql
from revcycle.operators.versions import latest_of_repeated_keys, latest_per_key


def union_by_name(frames: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Bag union of one or more frames, aligned by column name."""
    if isinstance(frames, DataFrame):
        return frames
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass(frozen=True)
class HistorySpec:
    """How one entity is staged and merged."""

    key: str
    stage: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    tie_columns: Sequence[str] | None = None
    exclude_from_compare: Sequence[str] = ()
    audit: AuditColumns = field(default_factory=AuditColumns)

    def tracked(self, columns: Sequence[str]) -> list[str]:
        skip = {self.key, *self.exclude_from_compare}
        return [c for c in columns if c not in skip]


def stage_batch(spec: HistorySpec, raw: DataFrame, few_repeats: bool = False) -> DataFrame:
    """Staged rows reduced to one per non-NULL key; NULL-key rows kept, once per content.

    ``few_repeats`` shuffles only rows whose key may repeat, at the price of reading ``raw`` twice.
    """
    staged = spec.stage(raw)
    if few_repeats:
        latest = latest_of_repeated_keys(staged, spec.key, spec.order, spec.tie_columns)
    else:
        latest = latest_per_key(staged, [spec.key], spec.order, spec.tie_columns)
    null_rows = staged.where(F.col(spec.key).isNull()).dropDuplicates()
    return latest.unionByName(null_rows)


def merge_history(
    spec: HistorySpec,
    history: DataFrame | None,
    raw: DataFrame,
    stamp: datetime | date,
    replace_changed: bool = True,
    newer_by: Sequence[str] | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """The merged history or, with ``only_changes``, what differs from the stored one: all rows, if there is none."""
    batch = stage_batch(spec, raw, few_repeats=only_changes and history is None)
    if history is None:
        return initial_history(batch, F.lit(stamp), spec.audit)
    return scd2_merge(
        history,
        batch,
        spec.key,
        spec.tracked(batch.columns),
        F.lit(stamp),
        spec.audit,
        replace_changed=replace_changed,
        newer_by=newer_by,
        only_changes=only_changes,
    )


# --- transactions ----------------------------------------------------------

TRANSACTION_SOURCE_COLUMNS = [
    "TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID", "VisitDate",
    "ServiceDate", "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount", "ClaimID",
    "PayorID", "ProcedureCode", "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID",
    "InsertDate", "ModifiedDate", "datasource",
]


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Source-scoped key, raw id and source dates renamed, quarantine flag."""
    return raw.selectExpr(
        f"{scoped_key_sql('TransactionID')} AS TransactionID",
        "TransactionID AS SRC_TransactionID",
        *TRANSACTION_SOURCE_COLUMNS[1:19],
        "InsertDate AS SRC_InsertDate",
        "ModifiedDate AS SRC_ModifiedDate",
        "datasource",
        f"{quarantine_sql(['TransactionID', 'EncounterID', 'PatientID', 'VisitDate'])} AS {FLAG}",
    )


# Ties between equal modified dates compare the source columns in table order.
TRANSACTION_TIES = ["SRC_TransactionID", *TRANSACTION_SOURCE_COLUMNS[1:19], "SRC_InsertDate", "SRC_ModifiedDate", "datasource"]

TRANSACTIONS = HistorySpec(
    key="TransactionID",
    stage=stage_transactions,
    order=["SRC_ModifiedDate"],
    tie_columns=TRANSACTION_TIES,
)


def silver_transactions(history: DataFrame | None, extracts: DataFrame | Sequence[DataFrame], run_ts: datetime, only_changes: bool = False) -> DataFrame:
    """Billing lines of all hospitals merged into the type-2 transaction history."""
    return merge_history(TRANSACTIONS, history, union_by_name(extracts), run_ts, only_changes=only_changes)


# --- encounters ------------------------------------------------------------

def stage_encounters(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        f"{scoped_key_sql('EncounterID')} AS EncounterID",
        "EncounterID AS SRC_EncounterID",
        "PatientID", "EncounterDate", "EncounterType", "ProviderID", "DepartmentID", "ProcedureCode",
        "InsertedDate AS SRC_InsertedDate",
        "ModifiedDate AS SRC_ModifiedDate",
        "datasource",
        f"{quarantine_sql(['EncounterID', 'PatientID'])} AS {FLAG}",
    )


ENCOUNTERS = HistorySpec(key="EncounterID", stage=stage_encounters, order=["SRC_ModifiedDate"])


def silver_encounters(history: DataFrame | None, extracts: DataFrame | Sequence[DataFrame], run_ts: datetime, only_changes: bool = False) -> DataFrame:
    """Encounters of all hospitals merged into a type-2 history keyed by scoped encounter id."""
    return merge_history(ENCOUNTERS, history, union_by_name(extracts), run_ts, only_changes=only_changes)


# --- patients --------------------------------------------------------------

# Hospital B's patient columns and their names in the common model.
PATIENT_B_NAMES = {
    "ID": "PatientID",
    "F_Name": "FirstName",
    "L_Name": "LastName",
    "M_Name": "MiddleName",
    "Updated_Date": "ModifiedDate",
}
PATIENT_COLUMNS = [
    "PatientID", "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB",
    "Address", "ModifiedDate", "datasource",
]


def conform_schema(frame: DataFrame, mapping: dict[str, str], columns: Sequence[str]) -> DataFrame:
    """Rename a source's columns onto the common model and order them."""
    back = {mapping.get(c, c): c for c in frame.columns}
    return frame.selectExpr(*[f"`{back[c]}` AS `{c}`" for c in columns])


def conform_patients(hosa: DataFrame, hosb: DataFrame) -> DataFrame:
    """Both hospitals' patients under one set of column names."""
    return conform_schema(hosa, {}, PATIENT_COLUMNS).unionByName(
        conform_schema(hosb, PATIENT_B_NAMES, PATIENT_COLUMNS)
    )


def stage_patients(conformed: DataFrame) -> DataFrame:
    """Key, raw id, modified date as a midnight timestamp, quarantine flag.

    A first name equal to the word ``null`` in any case is treated as missing;
    an empty name is not.
    """
    flag = quarantine_sql(["PatientID", "DOB", "FirstName"], {"FirstName": ["null"]})
    return conformed.selectExpr(
        f"{scoped_key_sql('PatientID')} AS Patient_Key",
        "PatientID AS SRC_PatientID",
        "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB", "Address",
        f"{utc_midnight_sql('ModifiedDate')} AS SRC_ModifiedDate",
        "datasource",
        f"{flag} AS {FLAG}",
    )


PATIENT_AUDIT = AuditColumns(inserted="inserted_date", modified="modified_date", current="is_current")

PATIENTS = HistorySpec(
    key="Patient_Key",
    stage=stage_patients,
    order=["SRC_ModifiedDate"],
    exclude_from_compare=[FLAG],
    audit=PATIENT_AUDIT,
)


def silver_patients(
    history: DataFrame | None,
    hosa: DataFrame,
    hosb: DataFrame,
    run_ts: datetime,
    replace_changed: bool = True,
    only_changes: bool = False,
) -> DataFrame:
    """Conformed patients merged into the type-2 patient history.

    ``replace_changed=False`` gives the one-statement behaviour in which a
    changed patient is expired and its new version waits for a later batch.
    """
    return merge_history(PATIENTS, history, conform_patients(hosa, hosb), run_ts, replace_changed, only_changes=only_changes)


# --- claims ----------------------------------------------------------------

CLAIM_TEXT_COLUMNS = ["PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay"]


def stage_claims(bronze: DataFrame) -> DataFrame:
    """Scoped key, dates parsed strictly as ``yyyy-MM-dd``; money stays text.

    A claim is quarantined when its id, transaction or patient is missing, its
    service date does not parse, or no hospital could be assigned (no key).
    """
    service = iso_date_sql("ServiceDate")
    key = scoped_key_sql("ClaimID")
    flag = f"({quarantine_sql(['ClaimID', 'TransactionID', 'PatientID'])} OR ({service}) IS NULL OR {key} IS NULL)"
    return bronze.selectExpr(
        f"{key} AS ClaimID",
        "ClaimID AS SRC_ClaimID",
        "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
        f"{service} AS ServiceDate",
        f"{iso_date_sql('ClaimDate')} AS ClaimDate",
        *CLAIM_TEXT_COLUMNS,
        f"{iso_date_sql('InsertDate')} AS SRC_InsertDate",
        f"{iso_date_sql('ModifiedDate')} AS SRC_ModifiedDate",
        "datasource",
        f"{flag} AS {FLAG}",
    )


CLAIMS = HistorySpec(key="ClaimID", stage=stage_claims, order=["SRC_ModifiedDate"])


def silver_claims(history: DataFrame | None, bronze_claims: DataFrame, run_ts: datetime, only_changes: bool = False) -> DataFrame:
    """Bronze claims parsed, flagged and merged into a type-2 claim history."""
    return merge_history(CLAIMS, history, bronze_claims, run_ts, only_changes=only_changes)


# --- procedure codes -------------------------------------------------------

CPT_COLUMNS = ["cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status"]


def stage_cpt_codes(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr(*CPT_COLUMNS, f"{quarantine_sql(['cpt_codes', 'procedure_code_descriptions'])} AS {FLAG}")


CPT_CODES = HistorySpec(
    key="cpt_codes",
    stage=stage_cpt_codes,
    order=[],
    tie_columns=["procedure_code_category", "procedure_code_descriptions", "code_status"],
)


def silver_cpt_codes(history: DataFrame | None, bronze_codes: DataFrame, run_ts: datetime) -> DataFrame:
    """Procedure codes merged into a type-2 history keyed by the code text."""
    return merge_history(CPT_CODES, history, bronze_codes, run_ts)


# --- registry (NPI) --------------------------------------------------------

NPI_TRACKED = ["first_name", "last_name", "position", "organisation_name", "last_updated"]
NPI_AUDIT = AuditColumns(
    inserted="inserted_date", modified="updated_date", current="is_current_flag", stamp_type=T.DateType()
)


def stage_npi(registry: DataFrame) -> DataFrame:
    return registry.select("npi_id", *NPI_TRACKED)


NPI = HistorySpec(key="npi_id", stage=stage_npi, order=[], tie_columns=NPI_TRACKED, audit=NPI_AUDIT)


def silver_npi(history: DataFrame | None, registry_rows: DataFrame, as_of: date) -> DataFrame:
    """Flattened registry records merged into a type-2 history keyed by number."""
    return merge_history(NPI, history, registry_rows, as_of)


# --- diagnosis codes -------------------------------------------------------

ICD_SCHEMA = T.StructType(
    [
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_code_type", T.StringType()),
        T.StructField("code_description", T.StringType()),
        T.StructField("inserted_date", T.DateType()),
        T.StructField("updated_date", T.DateType()),
        T.StructField("is_current_flag", T.BooleanType()),
    ]
)


def icd_batch(extract_rows: DataFrame) -> DataFrame:
    """One row per code: the greatest description (NULL lowest)."""
    return latest_per_key(extract_rows.select(*ICD_SCHEMA.fieldNames()), ["icd_code"], ["code_description"])


def silver_icd_codes(table: DataFrame | None, extract_rows: DataFrame) -> DataFrame:
    """Upsert diagnosis codes: a changed description is overwritten in place, the code stays current."""
    spark = extract_rows.sparkSession
    table = table if table is not None else spark.createDataFrame([], ICD_SCHEMA)
    return upsert_in_place(
        table,
        icd_batch(extract_rows),
        "icd_code",
        compare=["code_description"],
        take_from_batch=["code_description", "updated_date"],
    )


def icd_upsert_as_written(table: DataFrame | None, extract_rows: DataFrame) -> DataFrame:
    """The in-place upsert with a plain comparison that clears the current flag on change."""
    spark = extract_rows.sparkSession
    table = table if table is not None else spark.createDataFrame([], ICD_SCHEMA)
    return upsert_in_place(
        table,
        icd_batch(extract_rows),
        "icd_code",
        compare=["code_description"],
        take_from_batch=["code_description", "updated_date"],
        set_on_change={"is_current_flag": F.lit(False)},
        null_safe=False,
    )


# --- snapshots -------------------------------------------------------------

def silver_departments(extracts: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Full reload of departments with source-scoped keys; repeated rows kept."""
    raw = union_by_name(extracts)
    return raw.selectExpr(
        f"{scoped_key_sql('DeptID')} AS Dept_Id",
        "DeptID AS SRC_Dept_Id",
        "Name",
        "datasource",
        f"{quarantine_sql(['DeptID', 'Name'])} AS {FLAG}",
    )


PROVIDER_COLUMNS = ["ProviderID", "FirstName", "LastName", "Specialization", "DeptID", "NPI", "datasource"]


def silver_providers(extracts: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Full reload of distinct provider rows; the registry number stays a 64-bit integer."""
    raw = union_by_name(extracts).selectExpr(*[c if c != "NPI" else "CAST(NPI AS bigint) AS NPI" for c in PROVIDER_COLUMNS])
    return raw.distinct().selectExpr("*", f"{quarantine_sql(['ProviderID', 'DeptID'])} AS {FLAG}")


def staged_patients(hosa: DataFrame, hosb: DataFrame, source: str | None = None) -> DataFrame:
    """Every conformed, keyed and flagged patient row, without de-duplication."""
    staged = stage_patients(conform_patients(hosa, hosb))
    return staged if source is None else staged.where(F.col("datasource") == F.lit(source))


def quarantine_review(staged: DataFrame) -> DataFrame:
    """Staged rows with the quarantined ones first, for data stewards."""
    return staged.orderBy(F.col(FLAG).desc(), "Patient_Key", "SRC_ModifiedDate")
