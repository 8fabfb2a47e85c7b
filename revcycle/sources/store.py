"""Table storage on plain Parquet folders.

A published table is a folder of versions, ``<root>/v=<version>``.  A version
is written in full by one Spark job; the job commit writes ``_SUCCESS`` last, so
a version without it is ignored.  Readers take the version committed last,
so a refresh never shows an empty or half-written table, and a failed write
leaves the previous version in place.

A version may hold only what changed since another one (:func:`publish_changes`).
It is read together with the versions it builds on, so those must be kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.operators.versions import mark_hashed_keys

VERSION_PREFIX = "v="

#: Columns of a version that holds changes only: a key whose earlier row goes, and whether the row itself belongs to the table.
REPLACED, STORED = "_replaced", "_stored"
#: So many versions in a row may hold changes only; then one is written whole, so that reads stay short.
MAX_CHANGES = 8


def version_name(run_ts: datetime) -> str:
    """A sortable folder name for a run, from its UTC start time."""
    ts = run_ts.astimezone(timezone.utc) if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    return ts.strftime("%Y%m%dT%H%M%S%fZ")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Spark job's committed output."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions in the order in which they were committed, whatever their names."""
    root = root.rstrip("/")
    found = []
    for name in list_dirs(spark, root):
        fs, done = _fs(spark, f"{root}/{name}/_SUCCESS")
        if name.startswith(VERSION_PREFIX) and fs.exists(done):
            found.append((fs.getFileStatus(done).getModificationTime(), name[len(VERSION_PREFIX):]))
    return [version for _, version in sorted(found)]


def version_before(spark: SparkSession, root: str, version: str) -> str | None:
    """The version committed last before ``version``, or last of all if that isn't there yet."""
    versions = committed_versions(spark, root)
    earlier = versions[: versions.index(version)] if version in versions else versions
    return earlier[-1] if earlier else None


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The latest committed version of a table, or None (or an empty ``schema`` table)."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return read_version(spark, root, version)


def _parts(spark: SparkSession, root: str, version: str) -> list[DataFrame]:
    """What a version and those it builds on hold themselves, oldest first."""
    parts = [spark.read.parquet(version_path(root, version))]
    while REPLACED in parts[0].columns:
        parts.insert(0, spark.read.parquet(version_path(root, parts[0].schema[REPLACED].metadata["after"])))
    return parts


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """All rows of a version, those that it keeps from earlier versions included.

    Only rows whose key may have been replaced are shuffled.
    """
    parts = _parts(spark, root, version)
    if len(parts) == 1:
        return parts[0]
    about, columns = parts[-1].schema[REPLACED].metadata, parts[0].columns
    key = about["key"]
    own = [part.where(STORED) if STORED in part.columns else part for part in parts]
    rows = reduce(DataFrame.unionByName, [part.select(*columns, F.lit(i).alias("_at")) for i, part in enumerate(own)])
    gone = [part.where(f"{REPLACED} IS NOT NULL").select(F.col(REPLACED).alias("_gone"), F.lit(i).alias("_before")) for i, part in enumerate(parts) if i]
    gone = reduce(DataFrame.unionByName, gone)
    marked = mark_hashed_keys(rows, gone.selectExpr("xxhash64(_gone) AS _hash"), key)
    may_go = f"_met AND `{key}` IS NOT NULL AND coalesce({about['current'] or 'TRUE'}, FALSE) AND _at < {len(parts) - 1}"
    left = marked.where(may_go).join(gone, (F.col(key) == F.col("_gone")) & (F.col("_at") < F.col("_before")), "left_anti")
    stamps = {name: F.timestamp_micros(F.lit(micros)) for name, micros in about["stamps"].items()}
    return marked.where(f"NOT ({may_go})").unionByName(left).select(*columns).withColumns(stamps)


def takes_changes(spark: SparkSession, root: str) -> bool:
    """Whether the next version of a table may hold only what differs from the current one, if any."""
    version = current_version(spark, root)
    return version is None or len(_parts(spark, root, version)) <= MAX_CHANGES


def read_changes(spark: SparkSession, root: str, version: str) -> tuple[DataFrame, str] | None:
    """What a version changed and the version it builds on; None for one written whole."""
    rows = spark.read.parquet(version_path(root, version))
    return (rows, rows.schema[REPLACED].metadata["after"]) if REPLACED in rows.columns else None


def publish_changes(
    rows: DataFrame, root: str, version: str, key: str, current: str = "", stamps: Mapping[str, datetime] | None = None
) -> DataFrame:
    """Write a version that holds only what differs from the current one; return the whole table.

    A row's ``_replaced``, if not NULL, is a ``key`` whose earlier row leaves the
    table (where ``current`` names a flag: the row so flagged).  Rows with
    ``_stored`` false say only that.  Columns in ``stamps`` have one value in the whole table.
    """
    spark = rows.sparkSession
    if not is_committed(spark, version_path(root, version)):
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
        micros = {name: (ts.astimezone(timezone.utc) - epoch) // timedelta(microseconds=1) for name, ts in (stamps or {}).items()}
        about = {"after": current_version(spark, root), "key": key, "current": current, "stamps": micros}
        publish(rows.withColumn(REPLACED, F.col(REPLACED).alias(REPLACED, metadata=about)), root, version)
    return read_version(spark, root, version)


def publish(df: DataFrame, root: str, version: str, files: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it read back.

    Writing the same version again after it committed is a no-op, which makes a
    rerun of an interrupted job idempotent.  ``files`` optionally coalesces the
    output to that many files (small code tables).
    """
    spark = df.sparkSession
    target = version_path(root, version)
    if not is_committed(spark, target):
        out = df.coalesce(files) if files else df
        out.write.mode("overwrite").parquet(target)
    return read_version(spark, root, version)


def publish_counted(df: DataFrame, root: str, version: str) -> tuple[DataFrame, int]:
    """:func:`publish`, with the number of rows written, which Spark reads from the file footers.

    An ``Observation`` would count them while they are written, but a session
    that has used one can no longer serialize models fitted in it.
    """
    written = publish(df, root, version)
    return written, written.count()


def archive_path(root: str, table: str, run_ts: datetime) -> str:
    """``<root>/archive/<yyyy>/<M>/<d>/<table>/<run>``: UTC date parts without padding."""
    ts = run_ts.astimezone(timezone.utc) if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)
    return f"{root.rstrip('/')}/archive/{ts.year}/{ts.month}/{ts.day}/{table}/run={version_name(ts)}"


def archive_table(spark: SparkSession, source_path: str, archive_root: str, table: str, run_ts: datetime) -> DataFrame | None:
    """Copy the Parquet table at ``source_path``, if it exists, to its dated archive folder.

    Rows are copied unchanged, repeated rows kept.  Returns the archived rows,
    or None when there is no table.  An archive already committed for this run
    is reused, never written twice.
    """
    if not path_exists(spark, source_path):
        return None
    return _archive(spark.read.parquet(source_path), archive_path(archive_root, table, run_ts))


def _archive(rows: DataFrame, target: str) -> DataFrame:
    spark = rows.sparkSession
    if not is_committed(spark, target):
        rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def archive_snapshot(spark: SparkSession, table_root: str, archive_root: str, table: str, run_ts: datetime) -> DataFrame | None:
    """Copy a table's latest version, written before ``run_ts``, to its dated archive folder.

    Returns the archived rows, or None when the table has no earlier version.
    A version written by this same run is never archived over itself, so a
    rerun of an interrupted load archives exactly what the first attempt did.
    """
    earlier = version_before(spark, table_root, version_name(run_ts))
    if earlier is None:
        return None
    return _archive(read_version(spark, table_root, earlier), archive_path(archive_root, table, run_ts))
