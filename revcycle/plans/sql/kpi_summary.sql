-- kpi_summary: DuckDB statement of the job's result over the raw tables.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY TransactionID, datasource ORDER BY ModifiedDate DESC NULLS LAST, TransactionID DESC NULLS LAST, EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, VisitDate DESC NULLS LAST, ServiceDate DESC NULLS LAST, PaidDate DESC NULLS LAST, VisitType DESC NULLS LAST, Amount DESC NULLS LAST, AmountType DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimID DESC NULLS LAST, PayorID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, ICDCode DESC NULLS LAST, LineOfBusiness DESC NULLS LAST, MedicaidID DESC NULLS LAST, MedicareID DESC NULLS LAST, InsertDate DESC NULLS LAST, ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST) AS rn
        FROM emr_transactions WHERE TransactionID IS NOT NULL AND datasource IS NOT NULL
    ) WHERE rn = 1
),
staged AS (
    SELECT * FROM latest
    UNION
    SELECT * FROM emr_transactions WHERE TransactionID IS NULL OR datasource IS NULL
),
history AS (
    SELECT TransactionID || '-' || datasource AS TransactionID, TransactionID AS SRC_TransactionID,
        EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType,
        PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID,
        InsertDate AS SRC_InsertDate, ModifiedDate AS SRC_ModifiedDate, datasource,
        (TransactionID IS NULL OR EncounterID IS NULL OR PatientID IS NULL OR VisitDate IS NULL) AS is_quarantined,
        TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_insertdate, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_modifieddate, TRUE AS is_current
    FROM staged
),
fact AS (
    SELECT TransactionID, SRC_TransactionID, EncounterID,
        PatientID || '-' || datasource AS FK_PatientID,
        (CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END) || ProviderID AS FK_ProviderID,
        DeptID || '-' || datasource AS FK_DeptID,
        ICDCode, CAST(ProcedureCode AS VARCHAR) AS ProcedureCode, VisitType, ServiceDate, PaidDate, Amount, PaidAmount,
        AmountType, ClaimID, datasource, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS refreshed_at
    FROM history WHERE is_current AND NOT is_quarantined
),
m AS (
    SELECT *, PaidDate - ServiceDate AS lag, DATE '2026-06-30' - ServiceDate AS age,
        CAST(CAST(Amount AS DECIMAL(18,4)) * 10000 AS BIGINT) AS amt_u, CAST(CAST(coalesce(PaidAmount, 0) AS DECIMAL(18,4)) * 10000 AS BIGINT) AS col_u,
        CAST(CAST(Amount AS DECIMAL(18,4)) * 10000 AS BIGINT) - CAST(CAST(coalesce(PaidAmount, 0) AS DECIMAL(18,4)) * 10000 AS BIGINT) AS bal_u
    FROM fact
),
g AS (SELECT count(*) AS n, CAST(sum(amt_u) AS HUGEINT) AS billed, CAST(sum(col_u) AS HUGEINT) AS collected,
        CAST(count(*) FILTER (WHERE PaidDate IS NOT NULL AND lag <= 30) AS HUGEINT) AS n30,
        CAST(count(*) FILTER (WHERE PaidDate IS NOT NULL AND lag <= 90) AS HUGEINT) AS n90,
        CAST(coalesce(sum(bal_u) FILTER (WHERE bal_u > 0 AND age > 90), 0) AS HUGEINT) AS ar90,
        CAST(sum(lag) FILTER (WHERE PaidDate IS NOT NULL) AS HUGEINT) AS lag_sum,
        CAST(count(*) FILTER (WHERE PaidDate IS NOT NULL) AS HUGEINT) AS paid_n FROM m WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 3 MONTH AS DATE))
SELECT 'Current Quarter Performance' AS metric_period, CAST(n AS BIGINT) AS total_transactions,
    (CASE WHEN (10000) IS NULL OR (10000) = 0 THEN NULL ELSE (CASE WHEN ((billed) < 0) <> ((10000) < 0) AND (billed) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(billed) * 100 + abs(10000)) // (2 * abs(10000)) AS DOUBLE) / 100.0 END) AS total_billed, (CASE WHEN (10000) IS NULL OR (10000) = 0 THEN NULL ELSE (CASE WHEN ((collected) < 0) <> ((10000) < 0) AND (collected) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(collected) * 100 + abs(10000)) // (2 * abs(10000)) AS DOUBLE) / 100.0 END) AS total_collected,
    (CASE WHEN (billed) IS NULL OR (billed) = 0 THEN NULL ELSE (CASE WHEN ((collected * 100) < 0) <> ((billed) < 0) AND (collected * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(collected * 100) * 100 + abs(billed)) // (2 * abs(billed)) AS DOUBLE) / 100.0 END) AS overall_collection_rate,
    (CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE (CASE WHEN ((n30 * 100) < 0) <> ((n) < 0) AND (n30 * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(n30 * 100) * 100 + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100.0 END) AS pct_collected_30_days,
    (CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE (CASE WHEN ((n90 * 100) < 0) <> ((n) < 0) AND (n90 * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(n90 * 100) * 100 + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100.0 END) AS pct_collected_90_days,
    (CASE WHEN (10000) IS NULL OR (10000) = 0 THEN NULL ELSE (CASE WHEN ((ar90) < 0) <> ((10000) < 0) AND (ar90) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(ar90) * 100 + abs(10000)) // (2 * abs(10000)) AS DOUBLE) / 100.0 END) AS aged_ar_90_plus,
    (CASE WHEN (paid_n) IS NULL OR (paid_n) = 0 THEN NULL ELSE (CASE WHEN ((lag_sum) < 0) <> ((paid_n) < 0) AND (lag_sum) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(lag_sum) * 10 + abs(paid_n)) // (2 * abs(paid_n)) AS DOUBLE) / 10.0 END) AS avg_collection_days,
    CASE WHEN n > 0 AND n30 * 100 >= n * 93 THEN 'Target Achieved' WHEN n > 0 AND n30 * 100 >= n * 73 THEN 'Approaching Target'
         ELSE 'Below Target' END AS performance_vs_target
FROM g
