"""Rebuilding a type-2 history from an extract's daily versions in one pass.

Replaying a merge once per distinct source-modified day, in day order, gives a
history that can be computed directly: each day's batch holds one row per key
(the greatest of that day's rows); a key gains a version on a day exactly when
that row differs NULL-safely from the key's previous day-row; a version is
current until the key's next version, whose day stamps its expiry.  So a window
over each key's day-rows, ordered by day, yields the whole history with one
shuffle instead of one merge job per day.  NULL-key rows appear once per
content, stamped with the day they first arrive.

:func:`replay_by_merges` runs the literal day-by-day merge loop; tests use it
to check the one-pass form on small inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import utc_midnight
from revcycle.operators.history import empty_history, rows_differ, scd2_merge
from revcycle.operators.versions import latest_per_key
from revcycle.plans import silver
from revcycle.plans.silver import HistorySpec


def replay_history(spec: HistorySpec, staged: DataFrame, day: str, stamp_of: Callable[[Column], Column]) -> DataFrame:
    """History after merging ``staged`` rows day by day (``day`` column ascending).

    ``stamp_of`` maps a day to the run stamp of that day's merge.
    """
    audit = spec.audit
    data_cols = list(staged.columns)
    tracked = spec.tracked(data_cols)
    day_rows = latest_per_key(staged, [spec.key, day], spec.order, spec.tie_columns)
    by_key = Window.partitionBy(spec.key).orderBy(F.col(day))
    prev = day_rows.select(
        "*", *[F.lag(F.col(c)).over(by_key).alias("p_" + c) for c in tracked], F.lag(F.col(day)).over(by_key).alias("_prev_day")
    )
    first = F.col("_prev_day").isNull()
    versions = prev.where(first | rows_differ("", "p_", tracked)).select(*data_cols)
    stamp = stamp_of(F.col(day)).cast(audit.stamp_type)
    next_stamp = F.lead(stamp).over(Window.partitionBy(spec.key).orderBy(F.col(day)))
    keyed = versions.select(
        *data_cols,
        stamp.alias(audit.inserted),
        F.coalesce(next_stamp, stamp).alias(audit.modified),
        next_stamp.isNull().alias(audit.current),
    )
    null_rows = staged.where(F.col(spec.key).isNull())
    first_seen = null_rows.groupBy(*data_cols).agg(F.min(F.col(day)).alias("_first"))
    null_hist = first_seen.select(
        *data_cols,
        stamp_of(F.col("_first")).cast(audit.stamp_type).alias(audit.inserted),
        stamp_of(F.col("_first")).cast(audit.stamp_type).alias(audit.modified),
        F.lit(True).alias(audit.current),
    )
    return keyed.unionByName(null_hist)


def replay_by_merges(spec: HistorySpec, staged: DataFrame, day: str, stamp_of: Callable[[Column], Column]) -> DataFrame:
    """The literal loop: one merge per distinct day (brings the day list to the driver)."""
    days = [r[0] for r in staged.select(day).distinct().orderBy(day).collect() if r[0] is not None]
    history = empty_history(staged.sparkSession, staged.schema, spec.audit)
    for d in days:
        batch_rows = staged.where(F.col(day) == F.lit(d))
        batch = latest_per_key(batch_rows, [spec.key], spec.order, spec.tie_columns).unionByName(
            batch_rows.where(F.col(spec.key).isNull()).dropDuplicates()
        )
        history = scd2_merge(history, batch, spec.key, spec.tracked(staged.columns), stamp_of(F.lit(d)), spec.audit)
        history = history.checkpoint(eager=True)
    return history


def _midnight(d: Column) -> Column:
    return utc_midnight(d)


def replay_transactions(extract: DataFrame) -> DataFrame:
    """The transaction history after one merge per ModifiedDate day, stamped at that day's UTC midnight."""
    staged = silver.stage_transactions(extract)
    return replay_history(silver.TRANSACTIONS, staged, "SRC_ModifiedDate", _midnight)


def replay_encounters(extract: DataFrame) -> DataFrame:
    staged = silver.stage_encounters(extract)
    return replay_history(silver.ENCOUNTERS, staged, "SRC_ModifiedDate", _midnight)


def replay_patients(hosa: DataFrame, hosb: DataFrame) -> DataFrame:
    staged = silver.stage_patients(silver.conform_patients(hosa, hosb))
    return replay_history(silver.PATIENTS, staged, "SRC_ModifiedDate", lambda d: d)


def patient_version_counts(history: DataFrame) -> DataFrame:
    """History rows per patient key, most versions first."""
    return (
        history.groupBy("Patient_Key")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc(), F.col("Patient_Key"))
    )


def encounter_version_counts(history: DataFrame) -> DataFrame:
    """Per raw encounter id and hospital, the history rows that carry a patient."""
    return (
        history.groupBy("SRC_EncounterID", "datasource")
        .agg(F.count("PatientID").alias("encounter_count"))
        .orderBy(F.col("encounter_count").desc(), F.col("SRC_EncounterID"), F.col("datasource"))
    )
