"""Whole-chain refreshes: silver then gold, and sources to gold.

Each table is published as a new version (see :mod:`revcycle.sources.store`),
so a failed job leaves the previous version current and readers never see a
partly refreshed table.  Gold tables are built from the published silver
tables, read back, and only when every silver table they read succeeded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.functions.parsing import parse_iso_date
from revcycle.plans import gold, ingest, silver
from revcycle.plans.ingest_runs import PATIENT_TABLES, SOURCE_TABLES, config_driven_load_run
from revcycle.plans.star import RawStar
from revcycle.sources import store
from revcycle.sources.tables import read_table

log = logging.getLogger(__name__)

SILVER_JOBS = [
    "silver_departments", "silver_providers", "silver_patients", "silver_encounters", "silver_transactions",
    "silver_claims", "silver_cpt_codes", "silver_icd_codes", "silver_npi",
]
# Gold tables and the silver tables each is built from.
GOLD_JOBS = {
    "dim_patient": ("silver_patients", lambda t, ts: gold.dim_patient(t)),
    "dim_provider": ("silver_providers", lambda t, ts: gold.dim_provider(t)),
    "dim_department": ("silver_departments", lambda t, ts: gold.dim_department(t)),
    "dim_cpt_code": ("silver_cpt_codes", gold.dim_cpt_code),
    "dim_icd": ("silver_icd_codes", gold.dim_icd),
    "dim_npi": ("silver_npi", gold.dim_npi),
    "fact_transactions": ("silver_transactions", gold.fact_transactions),
}
# Large histories: later loads store only the rows that they change or add, ...
HISTORIES = {
    "silver_patients": silver.PATIENTS, "silver_encounters": silver.ENCOUNTERS,
    "silver_transactions": silver.TRANSACTIONS, "silver_claims": silver.CLAIMS,
}
# ... and so do the gold tables built from them; each with its key and the columns that hold the run's time.
GOLD_KEYS = {"dim_patient": ("patient_key", []), "fact_transactions": ("TransactionID", ["refreshed_at"])}

RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def publish_history_changes(changes: DataFrame, spec: silver.HistorySpec, root: str, version: str) -> DataFrame:
    """Store the rows that a merge expired, each in place of its current copy, and those it added."""
    current = spec.audit.current
    replaced = F.when(~F.col(current), F.col(spec.key))
    return store.publish_changes(changes.withColumns({store.REPLACED: replaced, store.STORED: F.lit(True)}), root, version, spec.key, current)


def gold_changes(rows: DataFrame, history_changes: DataFrame) -> DataFrame:
    """New gold ``rows``, and the keys whose earlier gold row goes because its history row expired."""
    gone = history_changes.where(F.col(store.REPLACED).isNotNull()).select(store.REPLACED, F.lit(False).alias(store.STORED))
    return rows.withColumn(store.STORED, F.lit(True)).unionByName(gone, allowMissingColumns=True)


def silver_gold_refresh_star(star: RawStar, root: str, parallel_jobs: int = len(SILVER_JOBS)) -> DataFrame:
    """Run the nine silver jobs over ``star``'s raw inputs, then the six dimensions and the fact.

    History tables merge the inputs into the silver tables stored under ``root``,
    so a refresh over a later batch keeps all earlier rows.  It writes only what
    the batch changes in the large tables.
    The silver jobs are independent Spark jobs submitted together from a thread
    pool, so small tables do not leave the cluster idle while a large one runs;
    each gold table starts as soon as the silver table it reads is written.
    """
    spark = star.spark
    version = store.version_name(star.run_ts)
    star.stored = lambda name: store.read_current(spark, f"{root}/silver/{name}")
    star.only_changes = {name for name in HISTORIES if store.takes_changes(spark, f"{root}/silver/{name}")}
    counts: dict[str, int] = {}

    def run_silver(name: str) -> tuple[str, DataFrame | None]:
        try:
            if name in star.only_changes and store.current_version(spark, f"{root}/silver/{name}"):
                written = publish_history_changes(getattr(star, name), HISTORIES[name], f"{root}/silver/{name}", version)
                n = written.count()
            else:
                written, n = store.publish_counted(getattr(star, name), f"{root}/silver/{name}", version)
        except Exception as err:  # the previous version of this table stays current
            log.warning("silver job %s failed: %s", name, err)
            return name, None
        counts[name] = n
        return name, written

    def run_gold(name: str, source: DataFrame) -> None:
        silver_name, build = GOLD_JOBS[name]
        table = f"{root}/gold/{name}"
        changes = store.read_changes(spark, f"{root}/silver/{silver_name}", version) if name in GOLD_KEYS else None
        if changes and changes[1] == store.current_version(spark, table):
            key, stamps = GOLD_KEYS[name]
            rows = gold_changes(build(changes[0], star.run_ts), changes[0])
            counts[name] = store.publish_changes(rows, table, version, key, stamps=dict.fromkeys(stamps, star.run_ts)).count()
        else:
            _, counts[name] = store.publish_counted(build(source, star.run_ts), table, version)

    readers: dict[str, list[str]] = {}
    for name, (source, _) in GOLD_JOBS.items():
        readers.setdefault(source, []).append(name)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        silver_runs = [pool.submit(run_silver, name) for name in SILVER_JOBS]
        gold_runs = []
        for done in as_completed(silver_runs):
            name, written = done.result()
            if written is not None:
                gold_runs += [pool.submit(run_gold, g, written) for g in readers.get(name, [])]
        for run in gold_runs:
            run.result()
    order = SILVER_JOBS + list(GOLD_JOBS)
    return spark.createDataFrame([(n, counts[n]) for n in order if n in counts], RESULT_SCHEMA)


def silver_gold_refresh_run(spark: SparkSession, data_dir: str, root: str, run_ts: datetime, as_of: date) -> DataFrame:
    return silver_gold_refresh_star(RawStar(spark, data_dir, run_ts, as_of), root)


# Raw tables with a source-modified date; the others are read whole by every load.
MODIFIED_COLUMNS = {
    "emr_transactions": "ModifiedDate",
    "emr_encounters": "ModifiedDate",
    "patients_hosa": "ModifiedDate",
    "patients_hosb": "Updated_Date",
    "claims_landing": "ModifiedDate",
}


def modified_between(rows: DataFrame, name: str, first: date | None, end: date | None) -> DataFrame:
    """Rows of raw table ``name`` modified from ``first`` to before ``end``.

    Rows without a date belong to the time before any ``first``; tables without
    such a column are returned whole.
    """
    if name not in MODIFIED_COLUMNS:
        return rows
    modified = parse_iso_date(F.col(MODIFIED_COLUMNS[name]).cast("string"))
    if end is not None:
        rows = rows.where(F.coalesce(modified < F.lit(end), F.lit(True)))
    return rows if first is None else rows.where(modified >= F.lit(first))


GROWTH_SCHEMA = "table_name string, rows_before long, rows_after long, current_rows long"


def incremental_refresh_run(
    spark: SparkSession, data_dir: str, root: str, cutoff: date, run_ts1: datetime, run_ts2: datetime, as_of: date
) -> DataFrame:
    """Refresh from the rows modified before ``cutoff``, then merge the later ones into the stored tables.

    Returns each table's rows after the first and the second refresh, and how
    many of the latter are current.
    """

    def refresh(late: bool, run_ts: datetime) -> dict[str, DataFrame]:
        def read(name: str) -> DataFrame:
            return modified_between(read_table(spark, data_dir, name), name, *((cutoff, None) if late else (None, cutoff)))

        done = silver_gold_refresh_star(RawStar(spark, data_dir, run_ts, as_of, read), root).collect()
        layers = {name: "silver" if name in SILVER_JOBS else "gold" for name, _ in done}
        return {name: store.read_current(spark, f"{root}/{layer}/{name}") for name, layer in layers.items()}

    before = {name: table.count() for name, table in refresh(False, run_ts1).items()}
    rows = []
    for name, table in refresh(True, run_ts2).items():
        flag = next((c for c in ("is_current", "is_current_flag") if c in table.columns), None)
        count, current = table.agg(F.count("*"), F.count_if(F.col(flag)) if flag else F.count("*")).first()
        rows.append((name, before.get(name), count, current))
    return spark.createDataFrame(rows, GROWTH_SCHEMA)


def bronze_reader(spark: SparkSession, data_dir: str, bronze_root: str, config: DataFrame) -> Callable[[str], DataFrame]:
    """Raw-table reader that serves the EMR tables from the bronze folders just loaded.

    Each EMR table is the union of its hospitals' bronze folders named by the
    load configuration; the other inputs come from their own bronze tables.
    """
    targets = {(r["datasource"], r["tablename"]): r["targetpath"] for r in ingest.active_load_configs(config).collect()}
    raw_names = {v: k for k, v in SOURCE_TABLES.items()}

    def bronze(datasource: str, tablename: str, like: str) -> DataFrame:
        path = targets.get((datasource, tablename))
        current = store.read_current(spark, f"{bronze_root}/{path}") if path else None
        if current is None and path:
            raise FileNotFoundError(f"{datasource} {tablename} is configured but was never loaded")
        return read_table(spark, data_dir, like).limit(0) if current is None else current

    def read(name: str) -> DataFrame:
        if name in raw_names:
            parts = [bronze(ds, raw_names[name], name) for ds in ("hos-a", "hos-b")]
            return parts[0].unionByName(parts[1])
        for ds, table in PATIENT_TABLES.items():
            if name == table:
                return bronze(ds, "dbo.patients", table)
        landed = {
            "claims_landing": f"{bronze_root}/claims",
            "cpt_landing": f"{bronze_root}/cpt_codes",
        }
        if name in landed:
            return store.read_current(spark, landed[name])
        return read_table(spark, data_dir, name)

    return read


class _BronzeStar(RawStar):
    """A star whose claims, procedure codes and API extracts come from bronze."""

    bronze_root: str = ""

    @property
    def bronze_claims(self) -> DataFrame:  # bronze claims are already tagged
        return store.read_current(self.spark, f"{self.bronze_root}/claims")

    @property
    def silver_cpt_codes(self) -> DataFrame:
        codes = store.read_current(self.spark, f"{self.bronze_root}/cpt_codes")
        return silver.silver_cpt_codes(self.stored("silver_cpt_codes"), codes, self.run_ts)

    @property
    def icd_extract(self) -> DataFrame:
        return store.read_current(self.spark, f"{self.bronze_root}/icd_codes")

    @property
    def npi_extract(self) -> DataFrame:
        return store.read_current(self.spark, f"{self.bronze_root}/npi")


STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("tables_written", T.IntegerType()),
    ]
)


def end_to_end_refresh_run(spark: SparkSession, data_dir: str, root: str, run_ts: datetime, as_of: date) -> DataFrame:
    """Source loads, API extracts, landing files, then silver and gold; each stage only after the last succeeded."""
    root = root.rstrip("/")
    bronze_root = f"{root}/bronze"
    version = store.version_name(run_ts)

    def load() -> int:
        logged = config_driven_load_run(spark, data_dir, root, run_ts)
        active = ingest.active_load_configs(read_table(spark, data_dir, "load_config"))
        wanted = active.select("datasource", "tablename").distinct()
        missing = wanted.join(logged, (wanted["datasource"] == logged["data_source"]) & (wanted["tablename"] == logged["tablename"]), "left_anti")
        if failed_tables := missing.collect():
            raise RuntimeError(f"not loaded: {', '.join(f'{r.datasource} {r.tablename}' for r in failed_tables)}")
        return logged.count()

    def extracts() -> int:
        store.publish(ingest.icd_code_extract(read_table(spark, data_dir, "icd_nodes"), as_of), f"{bronze_root}/icd_codes", version, files=1)
        store.publish(ingest.npi_registry_extract(read_table(spark, data_dir, "npi_responses"), as_of), f"{bronze_root}/npi", version, files=1)
        return 2

    def landing() -> int:
        store.publish(ingest.claims_landing_to_bronze(read_table(spark, data_dir, "claims_landing")), f"{bronze_root}/claims", version)
        store.publish(ingest.cpt_landing_to_bronze(read_table(spark, data_dir, "cpt_landing")), f"{bronze_root}/cpt_codes", version)
        return 2

    def refresh() -> int:
        reader = bronze_reader(spark, data_dir, bronze_root, read_table(spark, data_dir, "load_config"))
        star = _BronzeStar(spark, data_dir, run_ts, as_of, reader)
        star.bronze_root = bronze_root
        written = silver_gold_refresh_star(star, root).count()
        if written < len(SILVER_JOBS) + len(GOLD_JOBS):
            raise RuntimeError("some silver tables failed; they and the gold tables built from them were left as they were")
        return written

    results: list[tuple[int, str, int]] = []
    failed = False
    for i, stage in enumerate([load, extracts, landing, refresh], start=1):
        if failed:
            results.append((i, "skipped", 0))
            continue
        try:
            results.append((i, "succeeded", int(stage())))
        except Exception as err:  # later stages are skipped after a failure
            log.warning("stage %d failed: %s", i, err)
            results.append((i, "failed", 0))
            failed = True
    return spark.createDataFrame(results, STAGE_SCHEMA).orderBy(F.col("stage"))
