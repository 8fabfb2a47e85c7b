"""The gold star derived from raw extracts, as lazy DataFrames.

Used where a job needs the star but not a published copy: each table is the
composition of its silver job (merging into the stored history, if there is one)
and its gold builder.
Spark plans only the parts a query reads.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revcycle.plans import gold, silver
from revcycle.plans.ingest import claims_landing_to_bronze, cpt_landing_to_bronze, icd_code_extract, npi_registry_extract
from revcycle.sources import store
from revcycle.sources.tables import read_table

DEFAULT_RUN_TS = datetime(2026, 6, 30, tzinfo=timezone.utc)
DEFAULT_AS_OF = date(2026, 6, 30)


@dataclass
class RawStar:
    """Silver and gold tables computed on demand from a folder of raw tables."""

    spark: SparkSession
    data_dir: str
    run_ts: datetime = DEFAULT_RUN_TS
    as_of: date = DEFAULT_AS_OF
    reader: Callable[[str], DataFrame] | None = None
    stored: Callable[[str], DataFrame | None] = lambda name: None
    #: Histories whose merge gives only the rows that it changes or adds.
    only_changes: Collection[str] = ()

    def raw(self, name: str) -> DataFrame:
        """Raw table ``name``: from ``reader`` when given, else from ``data_dir``."""
        if self.reader is not None:
            return self.reader(name)
        return read_table(self.spark, self.data_dir, name)

    # silver
    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(self.stored("silver_transactions"), self.raw("emr_transactions"), self.run_ts, only_changes="silver_transactions" in self.only_changes)

    @cached_property
    def silver_encounters(self) -> DataFrame:
        return silver.silver_encounters(self.stored("silver_encounters"), self.raw("emr_encounters"), self.run_ts, only_changes="silver_encounters" in self.only_changes)

    @cached_property
    def silver_patients(self) -> DataFrame:
        return silver.silver_patients(self.stored("silver_patients"), self.raw("patients_hosa"), self.raw("patients_hosb"), self.run_ts, only_changes="silver_patients" in self.only_changes)

    @cached_property
    def silver_departments(self) -> DataFrame:
        return silver.silver_departments(self.raw("emr_departments"))

    @cached_property
    def silver_providers(self) -> DataFrame:
        return silver.silver_providers(self.raw("emr_providers"))

    @cached_property
    def bronze_claims(self) -> DataFrame:
        return claims_landing_to_bronze(self.raw("claims_landing"))

    @cached_property
    def silver_claims(self) -> DataFrame:
        return silver.silver_claims(self.stored("silver_claims"), self.bronze_claims, self.run_ts, only_changes="silver_claims" in self.only_changes)

    @cached_property
    def silver_cpt_codes(self) -> DataFrame:
        return silver.silver_cpt_codes(self.stored("silver_cpt_codes"), cpt_landing_to_bronze(self.raw("cpt_landing")), self.run_ts)

    @cached_property
    def icd_extract(self) -> DataFrame:
        return icd_code_extract(self.raw("icd_nodes"), self.as_of)

    @cached_property
    def silver_icd_codes(self) -> DataFrame:
        return silver.silver_icd_codes(self.stored("silver_icd_codes"), self.icd_extract)

    @cached_property
    def npi_extract(self) -> DataFrame:
        return npi_registry_extract(self.raw("npi_responses"), self.as_of)

    @cached_property
    def silver_npi(self) -> DataFrame:
        return silver.silver_npi(self.stored("silver_npi"), self.npi_extract, self.as_of)

    # gold
    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_transactions(self.silver_transactions, self.run_ts)

    @cached_property
    def dim_department(self) -> DataFrame:
        return gold.dim_department(self.silver_departments)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return gold.dim_provider(self.silver_providers)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return gold.dim_patient(self.silver_patients)

    @cached_property
    def dim_cpt_code(self) -> DataFrame:
        return gold.dim_cpt_code(self.silver_cpt_codes, self.run_ts)

    @cached_property
    def dim_icd(self) -> DataFrame:
        return gold.dim_icd(self.silver_icd_codes, self.run_ts)

    @cached_property
    def dim_npi(self) -> DataFrame:
        return gold.dim_npi(self.silver_npi, self.run_ts)


@dataclass
class PublishedStar:
    """The silver and gold tables last published under a refresh's root, named as in :class:`RawStar`."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        layer = "silver" if name.startswith("silver_") else "gold"
        table = f"{self.root}/{layer}/{'fact_transactions' if name == 'fact' else name}"
        published = store.read_current(self.spark, table) if name.startswith(("silver_", "dim_", "fact")) else None
        if published is None:
            raise AttributeError(f"no table was published at {table}")
        return published


Star = RawStar | PublishedStar
