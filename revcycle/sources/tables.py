"""Readers for the raw tables, landed files and JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tables that bronze loads copy from the hospitals, landed files and the registry.
BRONZE_TABLES = (
    "emr_transactions",
    "emr_encounters",
    "patients_hosa",
    "patients_hosb",
    "emr_providers",
    "emr_departments",
    "claims_landing",
    "cpt_landing",
    "icd_nodes",
    "npi_responses",
)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return parquet_scan(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Header CSV files, those in subfolders included, as text; an empty field is NULL.

    Quoted values may hold commas, doubled quotes and line breaks.  Adds
    ``source_file``, the path of the file each row came from.
    """
    reader = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', recursiveFileLookup=True)
    rows = reader.csv(paths if isinstance(paths, str) else list(paths))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns], path.alias("source_file"))


def json_records_scan(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """JSON-lines documents, with a declared schema when given (no inference pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, str) else list(paths))
