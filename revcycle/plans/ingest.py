"""Ingestion: landing files and API documents to bronze, config-driven source loads.

The load configuration is a small control table: its active rows are the only
data brought to the driver, to decide which tables to copy.  Every copy itself
is a distributed read and write.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.functions.parsing import utc_date
from revcycle.operators.tree import reachable_paths
from revcycle.operators.versions import latest_per_key
from revcycle.sources import store

NO_BOOKMARK = date(1900, 1, 1)

log = logging.getLogger(__name__)

# --- landing files ------------------------------------------------------------

CLAIM_COLUMNS = [
    "ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate",
    "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible",
    "Coinsurance", "Copay", "InsertDate", "ModifiedDate",
]

# Landing folders of each hospital's claim files and the tag their rows get.
CLAIM_PATH_TAGS = [("hospital1", "hos-a"), ("hospital2", "hos-b")]


def tag_source_from_path(path: Column, rules=CLAIM_PATH_TAGS) -> Column:
    """The tag of the first rule whose text the path contains (case-sensitive); else NULL."""
    expr = F.lit(None).cast("string")
    for needle, tag in reversed(list(rules)):
        expr = F.when(path.contains(needle), F.lit(tag)).otherwise(expr)
    return expr


def claims_landing_to_bronze(landing: DataFrame, path_column: str = "source_file") -> DataFrame:
    """All landed claim rows as text, tagged with their hospital from the file path."""
    return landing.select(*CLAIM_COLUMNS, tag_source_from_path(F.col(path_column)).alias("datasource"))


def rows_per_source(bronze_claims: DataFrame) -> DataFrame:
    """Row count per hospital tag; untagged rows form their own (NULL) group."""
    return bronze_claims.groupBy("datasource").agg(F.count(F.lit(1)).alias("row_count"))


_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def normalize_column_name(name: str) -> str:
    """``CPT Codes`` / ``CPTCodes`` -> ``cpt_codes``: words joined by ``_``, lower case."""
    return _CAMEL.sub("_", name).replace(" ", "_").lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


CPT_COLUMNS = ["cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status"]


def cpt_landing_to_bronze(landing: DataFrame) -> DataFrame:
    """The procedure code file with normalised header names; values unchanged."""
    return normalize_column_names(landing).select(*CPT_COLUMNS)


# --- diagnosis code tree --------------------------------------------------------

ICD_CODE_TYPE = "ICD-10"
ROOT_SUFFIX = "/root"


def find_root_url(nodes: DataFrame, suffix: str = ROOT_SUFFIX) -> str:
    row = nodes.where(F.col("url").endswith(suffix)).agg(F.min("url").alias("u")).first()
    if row is None or row["u"] is None:
        raise ValueError(f"no node url ends with {suffix!r}")
    return row["u"]


def icd_code_extract(nodes: DataFrame, as_of: date, root_url: str | None = None) -> DataFrame:
    """Leaf codes reachable from the root, once per time reached, as bronze diagnosis codes.

    A leaf has a NULL child list (an empty list is an inner node with no
    children) and a non-NULL code and title.
    """
    root = root_url or find_root_url(nodes)
    paths = reachable_paths(nodes, root)
    leaves = nodes.where(
        F.col("child").isNull() & F.col("code").isNotNull() & F.col("title").getField("@value").isNotNull()
    ).select("url", "code", F.col("title").getField("@value").alias("description"))
    return paths.join(leaves, "url").select(
        F.col("code").alias("icd_code"),
        F.lit(ICD_CODE_TYPE).alias("icd_code_type"),
        F.col("description").alias("code_description"),
        F.lit(as_of).alias("inserted_date"),
        F.lit(as_of).alias("updated_date"),
        F.lit(True).alias("is_current_flag"),
    )


# --- provider registry ------------------------------------------------------------

NPI_SCHEMA = T.StructType(
    [
        T.StructField("npi_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("organisation_name", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("refreshed_at", T.DateType()),
    ]
)

PERSON_TYPE = "NPI-1"


def registry_lookup(responses: DataFrame) -> DataFrame:
    """Each number found by a search, with the results of its latest detail response.

    Latest = greatest ``fetched_at``, ties to the greatest ``response_id``.
    Numbers with no detail response are dropped by the inner join.
    """
    wanted = (
        responses.where(F.col("request_kind") == "search")
        .select(F.explode("results").alias("r"))
        .select(F.col("r.number").alias("number"))
        .where(F.col("number").isNotNull())
        .distinct()
    )
    details = responses.where((F.col("request_kind") == "detail") & F.col("requested_number").isNotNull())
    latest = latest_per_key(
        details.select("requested_number", "fetched_at", "response_id", "results"),
        ["requested_number"],
        ["fetched_at", "response_id"],
        tie_columns=["requested_number"],
    )
    return wanted.join(latest, F.col("number") == F.col("requested_number"), "inner").select("number", "results")


def registry_flatten(details: DataFrame, as_of: date) -> DataFrame:
    """One row per detail result; persons use their own names, organisations their official's.

    Missing or NULL fields (or a missing ``basic``) become empty text.
    """
    r = details.select(F.explode("results").alias("r")).select("r.*")
    person = F.col("enumeration_type") == F.lit(PERSON_TYPE)

    def basic(field: str) -> Column:
        return F.coalesce(F.col("basic").getField(field), F.lit(""))

    return r.select(
        F.col("number").alias("npi_id"),
        F.when(person, basic("first_name")).otherwise(basic("authorized_official_first_name")).alias("first_name"),
        F.when(person, basic("last_name")).otherwise(basic("authorized_official_last_name")).alias("last_name"),
        basic("authorized_official_title_or_position").alias("position"),
        basic("organization_name").alias("organisation_name"),
        basic("last_updated").cast("string").alias("last_updated"),
        F.lit(as_of).alias("refreshed_at"),
    )


def npi_registry_extract(responses: DataFrame, as_of: date) -> DataFrame:
    """Registry records of every searched number, flattened for bronze."""
    return registry_flatten(registry_lookup(responses), as_of)


# --- load configuration and bookmarks ------------------------------------------

def active_load_configs(config: DataFrame) -> DataFrame:
    """Configuration rows switched on: ``is_active`` exactly the text ``1``."""
    return config.where(F.col("is_active") == F.lit("1"))


def _bookmarks(config: DataFrame, audit: DataFrame, before: datetime | None = None) -> DataFrame:
    logged = audit if before is None else audit.where(F.col("loaddate") < F.lit(before))
    latest = logged.groupBy("data_source", "tablename").agg(F.max("loaddate").alias("_last"))
    active = active_load_configs(config)
    joined = active.join(
        latest,
        (active["datasource"] == latest["data_source"]) & (active["tablename"] == latest["tablename"]),
        "left",
    )
    return joined.select(
        active["datasource"],
        active["tablename"],
        active["loadtype"],
        active["watermark"],
        F.coalesce(utc_date(F.col("_last")), F.lit(NO_BOOKMARK)).alias("last_load_date"),
        active["targetpath"],
    )


def last_watermarks(config: DataFrame, audit: DataFrame, before: datetime | None = None) -> DataFrame:
    """Per active config row, the UTC date of the latest audited load (1900-01-01 if none).

    Source and table names match exactly.  ``before`` ignores audit rows logged
    at or after that instant, so a rerun of a load does not see its own rows.
    """
    return _bookmarks(config, audit, before).drop("targetpath")


def emr_incremental_extract(rows: DataFrame, source: str, since: date, column: str = "ModifiedDate") -> DataFrame:
    """Rows of one hospital changed on or after ``since``; NULL dates are not copied."""
    return rows.where((F.col("datasource") == F.lit(source)) & (F.col(column) >= F.lit(since)))


TRANSACTIONS_EXTRACT = """TransactionID string, EncounterID string, PatientID string, ProviderID string, DeptID string,
    VisitDate date, ServiceDate date, PaidDate date, VisitType string, Amount double, AmountType string, PaidAmount double,
    ClaimID string, PayorID string, ProcedureCode int, ICDCode string, LineOfBusiness string, MedicaidID string,
    MedicareID string, InsertDate date, ModifiedDate date, datasource string"""


# --- the audit log ------------------------------------------------------------------

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("tablename", T.StringType()),
        T.StructField("numberofrowscopied", T.IntegerType()),
        T.StructField("watermarkcolumnnname", T.StringType()),
        T.StructField("loaddate", T.TimestampType()),
    ]
)


@dataclass
class AuditLog:
    """Append-only load log kept as table versions under ``root``.

    Each append publishes a new version holding the old rows and the new one,
    so a reader always sees a whole log.  The log is one row per load, small
    whatever the data volume.
    """

    spark: SparkSession
    root: str

    def rows(self) -> DataFrame:
        return store.read_current(self.spark, self.root, AUDIT_SCHEMA)

    def _next_version(self, run_ts: datetime) -> str:
        run = store.version_name(run_ts)
        taken = [v for v in store.committed_versions(self.spark, self.root) if v.startswith(run)]
        return f"{run}-{len(taken) + 1:05d}"

    def seed(self, rows: DataFrame) -> None:
        """Start the log with existing rows if it has no version yet."""
        if store.current_version(self.spark, self.root) is None:
            store.publish(rows.select(*AUDIT_SCHEMA.fieldNames()), self.root, "00000000T000000000000Z", files=1)

    def append(self, rows: DataFrame, run_ts: datetime) -> DataFrame:
        merged = self.rows().unionByName(rows.select(*AUDIT_SCHEMA.fieldNames()))
        return store.publish(merged, self.root, self._next_version(run_ts), files=1)

    def reset(self, run_ts: datetime) -> DataFrame:
        """Drop every row: the next version is an empty log with the declared schema."""
        return store.publish(self.spark.createDataFrame([], AUDIT_SCHEMA), self.root, self._next_version(run_ts))


# --- configuration-driven load -------------------------------------------------------

SourceReader = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class LoadSpec:
    datasource: str
    tablename: str
    loadtype: str
    watermark: str | None
    targetpath: str

    @property
    def full(self) -> bool:
        return self.loadtype == "Full"

    @property
    def table(self) -> str:
        return self.tablename.split(".")[-1]


def _as_utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def config_driven_load(
    spark: SparkSession,
    config: DataFrame,
    read_source: SourceReader,
    bronze_root: str,
    audit: AuditLog,
    run_ts: datetime,
    parallel_tables: int = 4,
) -> DataFrame:
    """Load every active table as configured; returns this run's audit rows.

    Per table: skip if this run already logged it; otherwise archive the
    previous bronze, extract (all rows, or rows whose watermark column is on or
    after the bookmark), publish the new bronze and log the load.  A table that
    fails is skipped without touching the others.  Rerunning with the same
    ``run_ts`` finishes an interrupted run: bookmarks ignore this run's own
    audit rows, bronze versions and archives of this run are reused, and no
    audit row is written twice.  ``parallel_tables`` copies run at once.  An entry
    listed twice is loaded once; ValueError if one table has two different
    entries or two tables share a target folder.
    """
    run_ts = _as_utc(run_ts)
    version = store.version_name(run_ts)
    plan = _bookmarks(config, audit.rows(), before=run_ts).collect()
    bookmarks = {
        LoadSpec(r["datasource"], r["tablename"], r["loadtype"], r["watermark"], r["targetpath"]): r["last_load_date"] for r in plan
    }
    specs = sorted(bookmarks.items(), key=lambda item: (item[0].datasource, item[0].tablename))
    for what, of in (("source table", lambda s: (s.datasource, s.tablename)), ("target folder", lambda s: s.targetpath)):
        repeated = [one for one, n in Counter(of(spec) for spec in bookmarks).items() if n > 1]
        if repeated:
            raise ValueError(f"several load entries for one {what}: {repeated}")
    done = {
        (r["data_source"], r["tablename"])
        for r in audit.rows().where(F.col("loaddate") == F.lit(run_ts)).select("data_source", "tablename").collect()
    }
    todo = [(spec, bookmark) for spec, bookmark in specs if (spec.datasource, spec.tablename) not in done]

    def copy(spec: LoadSpec, bookmark) -> int | None:
        try:
            rows = read_source(spec.datasource, spec.tablename)
            if not spec.full:
                rows = rows.where(F.col(spec.watermark) >= F.lit(bookmark))
            table_root = f"{bronze_root.rstrip('/')}/{spec.targetpath}"
            store.archive_snapshot(spark, table_root, bronze_root, spec.targetpath, run_ts)
            return store.publish_counted(rows, table_root, version)[1]
        except Exception as err:  # one table's failure must not stop the others
            log.warning("load of %s %s failed: %s", spec.datasource, spec.tablename, err)
            return None

    # Copies run concurrently.  Each is logged in table order once it and every
    # earlier copy have finished, so audit ids do not depend on timing.
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        copies = [pool.submit(copy, spec, bookmark) for spec, bookmark in todo]
        for (spec, _), copied in zip(todo, copies):
            count = copied.result()
            if count is None:
                continue
            next_id = audit.rows().agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] + 1
            wm = spec.watermark if spec.watermark and spec.watermark.strip() else "N/A"
            row = spark.createDataFrame(
                [(int(next_id), spec.datasource, spec.tablename, int(count), wm, run_ts)], AUDIT_SCHEMA
            )
            audit.append(row, run_ts)
    return audit.rows().where(F.col("loaddate") == F.lit(run_ts))
