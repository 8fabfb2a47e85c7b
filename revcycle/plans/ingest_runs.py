"""Configuration-driven loads over a folder of raw tables standing in for the hospital databases.

Config ``tablename`` ``dbo.X`` with ``datasource`` D reads the rows of raw table
X whose datasource is D; patients come from each hospital's own table.  With a
real database the same load runs through :mod:`revcycle.sources.jdbc`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.plans.ingest import AuditLog, SourceReader, config_driven_load
from revcycle.sources.tables import read_table

# Source tables of the config and the raw table holding each of them.
SOURCE_TABLES = {
    "dbo.transactions": "emr_transactions",
    "dbo.encounters": "emr_encounters",
    "dbo.providers": "emr_providers",
    "dbo.departments": "emr_departments",
}
# Patients are kept per hospital, with each hospital's own column names.
PATIENT_TABLES = {"hos-a": "patients_hosa", "hos-b": "patients_hosb"}


def folder_source_reader(spark: SparkSession, data_dir: str):
    """A reader of (datasource, tablename) over the raw tables of ``data_dir``."""

    def read(datasource: str, tablename: str) -> DataFrame:
        if tablename == "dbo.patients":
            if datasource not in PATIENT_TABLES:
                raise KeyError(f"no patient table for {datasource}")
            rows = read_table(spark, data_dir, PATIENT_TABLES[datasource])
        elif tablename in SOURCE_TABLES:
            rows = read_table(spark, data_dir, SOURCE_TABLES[tablename])
        else:
            raise KeyError(f"no source table {tablename}")
        return rows.where(F.col("datasource") == F.lit(datasource))

    return read


def audit_log(spark: SparkSession, data_dir: str, workspace: str) -> AuditLog:
    """The workspace's audit log, started from the existing load history."""
    audit = AuditLog(spark, f"{workspace.rstrip('/')}/audit")
    audit.seed(read_table(spark, data_dir, "load_audit"))
    return audit


def config_driven_load_run(
    spark: SparkSession, data_dir: str, workspace: str, run_ts: datetime, read_source: SourceReader | None = None
) -> DataFrame:
    """Run the configured loads into ``workspace`` (bronze folders, archive, audit log)."""
    return config_driven_load(
        spark,
        read_table(spark, data_dir, "load_config"),
        read_source or folder_source_reader(spark, data_dir),
        f"{workspace.rstrip('/')}/bronze",
        audit_log(spark, data_dir, workspace),
        run_ts,
    )


def audit_reset_run(spark: SparkSession, data_dir: str, workspace: str, run_ts: datetime) -> DataFrame:
    """Empty the workspace's audit log, keeping the declared schema; returns its rows (none)."""
    audit = audit_log(spark, data_dir, workspace)
    audit.reset(run_ts)
    return audit.rows()
