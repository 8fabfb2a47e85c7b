"""Distinct patients over any span of months, from summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch has 2 to this power registers: 0.8% standard error in up to 16 KB.
SKETCH_SIZE = 14


def monthly_patient_sketches(fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per hospital and service month: its lines and a sketch of its distinct patients."""
    return fact.groupBy("datasource", F.date_format("ServiceDate", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("line_count"), F.hll_sketch_agg("FK_PatientID", size).alias("patients")
    )


def patient_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Lines and estimated distinct patients of each hospital for every span between two of its months.

    Reads only :func:`monthly_patient_sketches`.  A patient seen in several months
    of a span counts once.
    """
    starts = sketches.select("datasource", F.col("month").alias("from_month"))
    spans = sketches.join(starts, "datasource").where("from_month <= month")
    so_far = Window.partitionBy("datasource", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("patients").over(so_far)
    return spans.select(
        "datasource",
        "from_month",
        F.col("month").alias("to_month"),
        F.sum("line_count").over(so_far).alias("line_count"),
        F.hll_sketch_estimate(merged).cast("double").alias("approx_patients"),
    )
