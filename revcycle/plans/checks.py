"""Data checks: version selection, change tests, key integrity and orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import money, source_scoped_key
from revcycle.operators.versions import latest_per_key, mark_hashed_keys, version_rank
from revcycle.plans.silver import TRANSACTION_SOURCE_COLUMNS


def latest_version_per_key(transactions: DataFrame) -> DataFrame:
    """One row per (TransactionID, datasource): greatest ModifiedDate, ties to the greatest row."""
    return latest_per_key(transactions, ["TransactionID", "datasource"], ["ModifiedDate"], TRANSACTION_SOURCE_COLUMNS)


def change_detection_comparison(transactions: DataFrame) -> DataFrame:
    """Per key with two or more distinct versions: the NULL-blind and NULL-safe change tests.

    Compares the latest distinct version with the one before it over every
    column except the source insert and modified dates.
    """
    compared = [i for i, c in enumerate(TRANSACTION_SOURCE_COLUMNS) if c not in ("InsertDate", "ModifiedDate")]
    keyed = transactions.withColumn("_key", source_scoped_key("TransactionID")).where("_key IS NOT NULL")
    # A key with a single row has no second version, so its row need not be shuffled.
    several = keyed.groupBy(F.xxhash64("_key").alias("_hash")).count().where("count > 1")
    repeated = mark_hashed_keys(keyed, several, "_key").where("_met")
    versions = repeated.select("_key", version_rank(["ModifiedDate"], TRANSACTION_SOURCE_COLUMNS).alias("_new")).distinct()
    w = Window.partitionBy("_key").orderBy(F.desc("_new"))
    latest_two = versions.withColumn("_rn", F.row_number().over(w)).where("_rn <= 2")
    pair = latest_two.withColumn("_old", F.lead("_new").over(w)).where("_rn = 1 AND _old IS NOT NULL")
    as_written: list[Column] = [F.coalesce(F.col(f"_new._c{i}") != F.col(f"_old._c{i}"), F.lit(False)) for i in compared]
    null_safe: list[Column] = [~F.col(f"_new._c{i}").eqNullSafe(F.col(f"_old._c{i}")) for i in compared]
    return pair.select(
        F.col("_key").alias("TransactionID"),
        reduce(lambda a, b: a | b, as_written).alias("changed_as_written"),
        reduce(lambda a, b: a | b, null_safe).alias("changed_null_safe"),
        reduce(lambda a, b: a + b, [c.cast("int") for c in null_safe]).cast("int").alias("changed_columns"),
    )


def _key_counts(dim: DataFrame, key: str) -> DataFrame:
    return dim.groupBy(F.col(key).alias("_dkey")).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_dkey").isNotNull())


def gold_key_integrity_check(
    fact: DataFrame, dim_patient: DataFrame, dim_provider: DataFrame, dim_department: DataFrame
) -> DataFrame:
    """Per foreign key: NULL keys, orphans, repeated dimension keys and multiplied fact rows."""
    checks = [
        ("FK_PatientID", dim_patient, "patient_key"),
        ("FK_ProviderID", dim_provider, "ProviderID"),
        ("FK_DeptID", dim_department, "Dept_Id"),
    ]
    parts = []
    for fk, dim, key in checks:
        counts = _key_counts(dim, key)
        fact_side = (
            fact.select(fk)
            .join(counts, F.col(fk) == F.col("_dkey"), "left")
            .agg(
                F.count(F.lit(1)).alias("fact_rows"),
                F.count_if(F.col(fk).isNull()).alias("null_keys"),
                F.count_if(F.col(fk).isNotNull() & F.col("_k").isNull()).alias("orphan_rows"),
                F.lit(0).cast("bigint").alias("repeated_dim_keys"),
                F.count_if(F.col("_k") > 1).alias("multiplied_rows"),
            )
        )
        dim_side = counts.agg(
            F.lit(0).cast("bigint").alias("fact_rows"),
            F.lit(0).cast("bigint").alias("null_keys"),
            F.lit(0).cast("bigint").alias("orphan_rows"),
            F.count_if(F.col("_k") > 1).alias("repeated_dim_keys"),
            F.lit(0).cast("bigint").alias("multiplied_rows"),
        )
        parts.append(fact_side.unionByName(dim_side).withColumn("foreign_key", F.lit(fk)))
    both = reduce(lambda a, b: a.unionByName(b), parts)
    metrics = ["fact_rows", "null_keys", "orphan_rows", "repeated_dim_keys", "multiplied_rows"]
    return both.groupBy("foreign_key").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def orphan_references_check(
    fact: DataFrame,
    silver_encounters: DataFrame,
    dim_patient: DataFrame,
    dim_provider: DataFrame,
    dim_department: DataFrame,
    dim_cpt_code: DataFrame,
    dim_icd: DataFrame,
    silver_claims: DataFrame,
) -> DataFrame:
    """Per reference of a fact line, the lines whose reference is NULL or finds no published row.

    Each reference set is reduced to distinct keys before a left join, so no
    line is multiplied; one aggregate over the joined fact gives every count.
    """
    current_enc = silver_encounters.where(F.col("is_current"))
    current_claims = silver_claims.where(F.col("is_current"))
    refs = [
        ("encounter", ["EncounterID", "datasource"], current_enc, ["SRC_EncounterID", "datasource"]),
        ("patient", ["FK_PatientID"], dim_patient, ["patient_key"]),
        ("provider", ["FK_ProviderID"], dim_provider, ["ProviderID"]),
        ("department", ["FK_DeptID"], dim_department, ["Dept_Id"]),
        ("procedure", ["ProcedureCode"], dim_cpt_code, ["cpt_codes"]),
        ("diagnosis", ["ICDCode"], dim_icd, ["icd_code"]),
        ("claim", ["ClaimID", "datasource"], current_claims, ["SRC_ClaimID", "datasource"]),
    ]
    lines = fact.select("EncounterID", "datasource", "FK_PatientID", "FK_ProviderID", "FK_DeptID",
                        "ProcedureCode", "ICDCode", "ClaimID", money("Amount").alias("_amount"))
    aggs = [F.count(F.lit(1)).alias("checked")]
    for i, (name, fact_cols, table, table_cols) in enumerate(refs):
        keys = table.select(*[F.col(c).alias(f"_r{i}_{j}") for j, c in enumerate(table_cols)]).distinct()
        keys = keys.withColumn(f"_hit{i}", F.lit(True))
        cond = reduce(lambda a, b: a & b, [F.col(fc) == F.col(f"_r{i}_{j}") for j, fc in enumerate(fact_cols)])
        lines = lines.join(keys, cond, "left").drop(*[f"_r{i}_{j}" for j in range(len(table_cols))])
        missing = F.col(f"_hit{i}").isNull()
        aggs += [F.count_if(missing).alias(f"m{i}"), F.sum(F.when(missing, F.col("_amount"))).alias(f"a{i}")]
    one = lines.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("reference"),
            F.col("checked").alias("checked_rows"),
            F.col(f"m{i}").alias("missing_rows"),
            F.col(f"a{i}").cast("double").alias("missing_amount"),
        )
        for i, (name, _, _, _) in enumerate(refs)
    ]
    return one.select(F.inline(F.array(*rows)))
