"""Learned estimates of payment behaviour, trained with Spark ML.

Features are only what is known when a line is billed (visit type, amount
type, line of business, hospital, department, amount),
never the payment itself.  Categorical features are indexed and one-hot
encoded as sparse vectors; a logistic regression is fitted by distributed
L-BFGS, so training scales with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.session import new_workspace

# High-cardinality codes (payor, procedure) overfit a linear model and are left out.
LINE_CATEGORIES = ["VisitType", "AmountType", "LineOfBusiness", "datasource", "FK_DeptID"]


def classifier(categorical: Sequence[str], numeric: Sequence[str], label: str, reg: float = 0.01) -> Pipeline:
    """Index and one-hot encode ``categorical``, add ``numeric``, fit a logistic regression on ``label``."""
    indexed = [f"_{c}_idx" for c in categorical]
    encoded = [f"_{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(numeric), outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=50),
    ]
    return Pipeline(stages=stages)


def fit_stored(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` and return the model as stored, without its training summary.

    The summary refers to the session, which tasks can't receive once an
    ``Observation`` was used in it.
    """
    path = f"{new_workspace(train.sparkSession, 'model')}/pipeline"
    pipeline.fit(train).save(path)
    return PipelineModel.load(path)


def billed_lines(silver_transactions: DataFrame) -> DataFrame:
    """The fact's lines (current, clean) with the payor and line of business kept for features."""
    from revcycle.functions.keys import scoped_key_sql
    from revcycle.operators.quality import current_clean_rows

    return current_clean_rows(silver_transactions).selectExpr(
        "*", f"{scoped_key_sql('DeptID')} AS FK_DeptID"
    ).withColumn("ProcedureCode", F.col("ProcedureCode").cast("string"))


def _line_features(fact: DataFrame) -> DataFrame:
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in LINE_CATEGORIES}
    return fact.withColumns(filled).withColumn("_log_amount", F.log1p(F.greatest(F.coalesce(F.col("Amount"), F.lit(0.0)), F.lit(0.0))))


def payment_propensity(fact: DataFrame, as_of: date, horizon_days: int = 90) -> DataFrame:
    """Probability that a line is paid within ``horizon_days`` of service.

    Trains on lines served at least 180 days before ``as_of`` and scores lines
    served 180 to 90 days before it, whose outcome is known by ``as_of``.
    Returns TransactionID, the observed label ``paid90`` and ``p_paid90``.
    """
    label = (F.col("PaidDate").isNotNull() & (F.datediff("PaidDate", "ServiceDate") <= horizon_days))
    lines = _line_features(fact).withColumn("_label", label.cast("double"))
    train_end = as_of - timedelta(days=180)
    eval_end = as_of - timedelta(days=90)
    train = lines.where(F.col("ServiceDate") <= F.lit(train_end))
    evaluate = lines.where((F.col("ServiceDate") > F.lit(train_end)) & (F.col("ServiceDate") <= F.lit(eval_end)))
    model = fit_stored(classifier(LINE_CATEGORIES, ["_log_amount"], "_label"), train)
    scored = model.transform(evaluate)
    return scored.select(
        "TransactionID",
        (F.col("_label") > 0).alias("paid90"),
        vector_to_array("probability")[1].alias("p_paid90"),
    )


# Payor, provider and department ids add no held-out signal on the available claims and
# overfit; the payor type and hospital carry what there is.
CLAIM_CATEGORIES = ["PayorType", "datasource"]
DENIED_STATUSES = ["denied", "rejected"]
OPEN_STATUSES = ["pending"]


def _claim_features(claims: DataFrame) -> DataFrame:
    from revcycle.functions import parse_plain_number

    filled = {c: F.coalesce(F.col(c), F.lit("(none)")) for c in CLAIM_CATEGORIES}
    amount = parse_plain_number(F.regexp_replace(F.trim(F.col("ClaimAmount")), r"^\$", "")).cast("double")
    return (
        claims.withColumns(filled)
        .withColumn("_status", F.lower(F.trim(F.col("ClaimStatus"))))
        .withColumn("_log_amount", F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))))
    )


def claim_denial_model(current_claims: DataFrame, as_of: date, holdout_days: int = 180):
    """Fit the denial classifier on final claim statuses; returns (model, scored hold-out).

    Claims dated at least ``holdout_days`` before ``as_of`` train the model;
    later claims with a final status are held out to measure it.
    """
    claims = _claim_features(current_claims).where(F.col("_status").isNotNull())
    final = claims.where(~F.col("_status").isin(OPEN_STATUSES)).withColumn(
        "_label", F.col("_status").isin(DENIED_STATUSES).cast("double")
    )
    cut = as_of - timedelta(days=holdout_days)
    dated = F.coalesce(F.col("ClaimDate"), F.col("ServiceDate"))
    model = fit_stored(classifier(CLAIM_CATEGORIES, ["_log_amount"], "_label"), final.where(dated <= F.lit(cut)))
    holdout = model.transform(final.where(dated > F.lit(cut)))
    return model, holdout


def claim_denial_scores(current_claims: DataFrame, as_of: date, threshold: float = 0.5) -> DataFrame:
    """Denial probability of every claim still pending, from a model trained on final statuses."""
    model, _ = claim_denial_model(current_claims, as_of)
    pending = _claim_features(current_claims).where(F.col("_status").isin(OPEN_STATUSES)).withColumn("_label", F.lit(0.0))
    scored = model.transform(pending)
    p = vector_to_array("probability")[1]
    return scored.select(
        "ClaimID", "PayorID", "ClaimStatus",
        p.alias("p_denied"),
        (p >= threshold).alias("likely_denied"),
    )
