"""Rebuilding all tables from archived bronze loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.plans.refresh import GOLD_JOBS, SILVER_JOBS, modified_between, silver_gold_refresh_star
from revcycle.plans.star import RawStar
from revcycle.sources import store
from revcycle.sources.tables import BRONZE_TABLES, read_table

COMPARISON = "table_name string, live_rows long, rebuilt_rows long, differing_rows long"

#: Parts in which two tables are compared.
BUCKETS = 1024


def load_bronze(spark: SparkSession, root: str, read: Callable[[str], DataFrame], run_ts: datetime) -> None:
    """Replace every bronze table under ``root`` by what ``read`` gives, after archiving its previous rows."""

    def load(name: str) -> None:
        table = f"{root}/bronze/{name}"
        store.archive_snapshot(spark, table, root, name, run_ts)
        store.publish(read(name), table, store.version_name(run_ts))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(load, BRONZE_TABLES))


def difference(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """Rows of each table, and how many rows only one of them holds, repeats counted.

    Rows are dealt into buckets by their hash.  Buckets whose row counts and sums
    of two 64-bit hashes agree hold the same rows; only those of the other buckets
    are shuffled and compared in full.
    """
    names = [f"`{c}`" for c in a.columns]
    cells = ", ".join(f"{c} IS NULL, {c}" for c in names)
    both = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    both = both.selectExpr("*", f"xxhash64({cells}) AS _h", f"xxhash64('second', {cells}) AS _g").withColumn("_bucket", F.expr(f"pmod(_h, {BUCKETS})"))
    halves = [f"sum(_side * {half})" for h in ("_h", "_g") for half in (f"({h} & 4294967295L)", f"shiftrightunsigned({h}, 32)")]
    unlike = " OR ".join(f"{total} <> 0" for total in ["sum(_side)", *halves])
    buckets = both.groupBy("_bucket").agg(F.expr("count_if(_side = 1) AS a"), F.expr("count_if(_side = -1) AS b"), F.expr(f"({unlike}) AS unlike")).collect()
    differing = 0
    if found := [r["_bucket"] for r in buckets if r.unlike]:
        rows = both.where(F.col("_bucket").isin(found)).groupBy(*names).agg(F.abs(F.sum("_side")).alias("_n"))
        differing = rows.agg(F.sum("_n")).first()[0]
    return sum(r.a for r in buckets), sum(r.b for r in buckets), differing


def rebuild_from_archives_run(
    spark: SparkSession, data_dir: str, root: str, cuts: Sequence[date], last_run: datetime, as_of: date
) -> DataFrame:
    """Load bronze in parts, each merged into the live tables; then fill a second store from the archives alone.

    Each cut date ends one load, which runs at its midnight, and opens the next;
    the last load runs at ``last_run``.  A load's rows are found in the archive
    that the next load made, those of the last one in bronze.
    """
    runs = [datetime.combine(cut, time(), timezone.utc) for cut in cuts] + [last_run]
    for first, end, run_ts in zip([None, *cuts], [*cuts, None], runs):
        load_bronze(spark, root, lambda name: modified_between(read_table(spark, data_dir, name), name, first, end), run_ts)
        bronze = RawStar(spark, data_dir, run_ts, as_of, lambda name: store.read_current(spark, f"{root}/bronze/{name}"))
        silver_gold_refresh_star(bronze, f"{root}/live")
    for run_ts, next_run in zip(runs, [*runs[1:], None]):

        def archived(name: str) -> DataFrame:
            if next_run is None:
                return store.read_current(spark, f"{root}/bronze/{name}")
            return spark.read.parquet(store.archive_path(root, name, next_run))

        silver_gold_refresh_star(RawStar(spark, data_dir, run_ts, as_of, archived), f"{root}/rebuilt")
    tables = {name: "silver" for name in SILVER_JOBS} | {name: "gold" for name in GOLD_JOBS}

    def compare(name: str) -> tuple:
        live, rebuilt = (store.read_current(spark, f"{root}/{side}/{tables[name]}/{name}") for side in ("live", "rebuilt"))
        return name, *difference(live, rebuilt)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame(list(pool.map(compare, tables)), COMPARISON)
