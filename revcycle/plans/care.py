"""What belongs together in a patient's care: episodes of visits, returns, and procedures billed together."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import money
from revcycle.operators.quality import current_clean_rows

# --- episodes ------------------------------------------------------------------------

EPISODE_GAP_DAYS = 30


def episodes_of_care(silver_encounters: DataFrame, fact: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Visits of a patient less than ``gap_days`` apart, joined into episodes, with what their lines billed and collected.

    Lines are summed by encounter and visits by day before episodes are formed,
    so a patient's group holds at most one row a day.
    """
    zero = F.lit(0).cast("decimal(18,4)")
    billed = fact.where("EncounterID IS NOT NULL").groupBy(F.col("EncounterID").alias("SRC_EncounterID"), "datasource").agg(
        F.count("*").alias("lines"), F.sum(money("Amount")).alias("billed"), F.sum(money("PaidAmount")).alias("collected")
    )
    visits = current_clean_rows(silver_encounters).select("SRC_EncounterID", "datasource", "PatientID", "EncounterDate")
    days = visits.join(billed, ["SRC_EncounterID", "datasource"], "left").groupBy("datasource", "PatientID", "EncounterDate").agg(
        F.count("*").alias("visits"), *[F.coalesce(F.sum(c), zero).alias(c) for c in ("billed", "collected")], F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")
    )
    # A window also takes in what starts exactly when its gap ends.  Without a time zone, a day always has 24 hours.
    episode = F.session_window(F.col("EncounterDate").cast("timestamp_ntz"), f"{gap_days - 1} days")
    return days.groupBy("datasource", "PatientID", episode).agg(
        F.min("EncounterDate").alias("episode_start"),
        F.max("EncounterDate").alias("episode_end"),
        F.sum("visits").alias("visit_count"),
        F.sum("lines").alias("line_count"),
        F.sum("billed").cast("double").alias("total_billed"),
        F.sum("collected").cast("double").alias("total_collected"),
    ).drop("session_window")


# --- procedures billed together ---------------------------------------------------------


def encounter_codes(fact: DataFrame) -> DataFrame:
    """Every encounter with the sorted set of its procedure codes, empty if it has none."""
    return fact.groupBy("datasource", "EncounterID").agg(F.array_sort(F.collect_set("ProcedureCode")).alias("codes"))


def procedure_bundles(encounters: DataFrame, min_share: float = 0.001) -> DataFrame:
    """How often each code of a frequent bundle is billed where the bundle's other codes are.

    ``encounters`` are :func:`encounter_codes`.  A bundle is any set of codes
    that at least ``min_share`` of all encounters hold, and at least two.
    Every subset of a frequent set is frequent, so all counts come from one
    search for frequent sets.  Without encounters there are no bundles.
    """
    total = encounters.count()
    least = max(2, int((Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)))
    # Half a count below the least one: rounding cannot move the limit.
    search = FPGrowth(itemsCol="codes", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    sets = search.fit(encounters.select("codes")).freqItemsets
    sets = sets.select(F.array_sort("items").alias("items"), "freq")
    bundles = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("together_count"), F.explode("items").alias("expected_code"))
    bundles = bundles.withColumn("others", F.array_remove("items", F.col("expected_code")))
    of_others = sets.select(F.col("items").alias("others"), F.col("freq").alias("others_count"))
    of_code = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("expected_code"), F.col("freq").alias("code_count"))
    confidence = F.col("together_count") / F.col("others_count")
    return bundles.join(of_others, "others").join(of_code, "expected_code").select(
        F.array_join("others", ",").alias("other_codes"),
        "expected_code",
        "together_count",
        (F.col("others_count") - F.col("together_count")).alias("missing_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("code_count") / total)).alias("lift"),
    )


def missing_codes(encounters: DataFrame, bundles: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    """Encounters that hold all other codes of a bundle but not the one expected with them.

    Covers the bundles with at least ``min_confidence``.  An encounter meets a
    bundle under the rarest of the bundle's other codes.
    """
    expected = bundles.where((F.col("confidence") >= min_confidence) & (F.col("missing_count") > 0))
    expected = expected.select("other_codes", "expected_code", F.explode(F.split("other_codes", ",")).alias("code"))
    held = encounters.select("datasource", "EncounterID", "codes", F.explode("codes").alias("code"))
    frequency = held.groupBy("code").agg(F.count("*").alias("n"))
    rarest = expected.join(frequency, "code").groupBy("other_codes", "expected_code").agg(F.min_by("code", F.struct("n", "code")).alias("code"))
    lacks = ~F.array_contains("codes", F.col("expected_code")) & (F.size(F.array_except(F.split("other_codes", ","), "codes")) == 0)
    return held.join(rarest, "code").where(lacks).select("datasource", "EncounterID", "expected_code", "other_codes")


# --- return visits ------------------------------------------------------------------------

RETURN_DAYS = 30


def return_visits(silver_encounters: DataFrame, as_of: date, return_days: int = RETURN_DAYS) -> DataFrame:
    """How often patients are back within ``return_days`` of a visit, by hospital, department and visit type.

    A visit to any department of the hospital on a later day counts.  Visits too
    recent to be followed that long are left out, as are those without a date.
    Visits are counted by patient, day, department and type first, so a
    patient's window holds no more rows than days and places of care.
    """
    places = ["DepartmentID", "EncounterType"]
    visits = current_clean_rows(silver_encounters).where(F.col("EncounterDate") <= F.lit(as_of))
    visits = visits.withColumn("day", F.unix_date("EncounterDate")).groupBy("datasource", "PatientID", "day", *places).agg(F.count("*").alias("visits"))
    soon_after = Window.partitionBy("datasource", "PatientID").orderBy("day").rangeBetween(1, return_days)
    followed = visits.withColumn("wait", F.min("day").over(soon_after) - F.col("day")).where(F.col("day") + return_days <= F.unix_date(F.lit(as_of)))
    returned = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("visits"))), F.lit(0))
    return followed.groupBy("datasource", *places).agg(
        F.sum("visits").alias("visit_count"),
        returned.alias("returned_count"),
        (returned / F.sum("visits")).alias("return_rate"),
        (F.sum(F.col("wait") * F.col("visits")) / F.nullif(returned, F.lit(0))).alias("avg_days_to_return"),
    )
