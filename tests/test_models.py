"""Learned estimates judged on held-out lines and claims: ranking and calibration."""

from __future__ import annotations

import os
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.models.cash_forecast import learned_cash_flow_forecast
from revcycle.models.propensity import claim_denial_model, claim_denial_scores, classifier
from revcycle.plans.analytics import current_claims
from revcycle.plans.star import RawStar
from revcycle.sources.store import publish_counted


def test_payment_propensity_ranks_and_is_calibrated_on_held_out_lines(spark, data_root):
    scored = jobs.payment_propensity_model(spark, os.path.join(data_root, "sf0.01")).withColumn(
        "y", F.col("paid90").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_paid90", labelCol="y").evaluate(scored)
    observed, predicted = scored.agg(F.avg("y"), F.avg("p_paid90")).first()
    assert auc > 0.55
    assert abs(observed - predicted) < 0.05


def test_models_fit_in_a_session_that_published_counted_tables(spark, tmp_path):
    session = spark.newSession()
    lines = session.createDataFrame([(kind, float(i % 7), float(i % 2)) for i in range(20) for kind in "ab"], "kind string, size double, label double")
    written, count = publish_counted(lines, str(tmp_path / "lines"), "1")
    assert count == 40
    assert classifier(["kind"], ["size"], "label").fit(written).transform(written).select("prediction").distinct().count() > 0


def test_denial_classifier_held_out_rate_is_close(spark, data_root):
    star = RawStar(spark, os.path.join(data_root, "sf0.01"))
    _, held_out = claim_denial_model(current_claims(star.silver_claims), star.as_of)
    held_out = held_out.withColumn("p", vector_to_array("probability")[1])
    observed, predicted, low, high = held_out.agg(F.avg("_label"), F.avg("p"), F.min("p"), F.max("p")).first()
    assert 0.0 <= low <= high <= 1.0
    assert abs(observed - predicted) < 0.1


def test_denial_scores_in_a_session_that_observed_a_query(spark):
    session, seen = spark.newSession(), Observation()
    session.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    days = {"denied": date(2025, 1, 1), "paid": date(2025, 1, 2), "pending": date(2026, 6, 1)}
    claims = [(f"{status}{i}", "P", status, "HMO", "hos-a", str(100 + i), day) for status, day in days.items() for i in range(5)]
    columns = "ClaimID string, PayorID string, ClaimStatus string, PayorType string, datasource string, ClaimAmount string, ClaimDate date"
    current = session.createDataFrame(claims, columns).withColumn("ServiceDate", F.col("ClaimDate"))
    assert {r.ClaimID for r in claim_denial_scores(current, date(2026, 6, 30)).collect()} == {f"pending{i}" for i in range(5)}


def test_denial_scores_cover_every_pending_claim(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    star = RawStar(spark, data_dir)
    pending = current_claims(star.silver_claims).where(F.lower(F.trim("ClaimStatus")) == "pending").count()
    scores = jobs.claim_denial_classifier(spark, data_dir)
    assert scores.count() == pending
    assert scores.where(F.col("p_denied").isNull()).count() == 0


def test_forecast_covers_remainders_and_learns_from_all_history(spark):
    # Each month of 2024 one line is served on the 1st and paid in full on the 15th of the next month.
    paid = [(date(2024, m, 1), date(2024 + m // 12, m % 12 + 1, 15), 100.0, 100.0) for m in range(1, 13)]
    late = [(date(2026, 6, 1), None, 80.0, None), (date(2026, 6, 1), date(2026, 6, 9), 50.0, 30.0), (date(2026, 6, 1), date(2026, 6, 9), 50.0, 50.0)]
    fact = spark.createDataFrame(paid + late, "ServiceDate date, PaidDate date, Amount double, PaidAmount double")
    rows = {r.period: r for r in learned_cash_flow_forecast(fact, date(2026, 6, 30)).collect()}
    assert [(rows[k].open_lines, rows[k].open_balance, rows[k].expected_collections) for k in (1, 2, 3)] == [(2, 100.0, 100.0), (2, 100.0, 0.0), (2, 100.0, 0.0)]


def test_forecast_comes_near_what_was_collected(spark, data_root):
    as_of = date(2025, 12, 31)
    fact = RawStar(spark, os.path.join(data_root, "sf0.01")).fact
    expected = learned_cash_flow_forecast(fact, as_of).agg(F.sum("expected_collections")).first()[0]
    owed = fact.where(f"Amount > 0 AND ServiceDate <= DATE'{as_of}' AND PaidDate > DATE'{as_of}' AND PaidDate <= DATE'{as_of}' + 90")
    collected = owed.agg(F.sum("PaidAmount")).first()[0]
    assert abs(expected / collected - 1) < 0.3, (expected, collected)
