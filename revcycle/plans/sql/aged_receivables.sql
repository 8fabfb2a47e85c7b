-- aged_receivables: DuckDB statement of the job's result over the raw tables.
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
dim_department AS (
    SELECT DISTINCT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource
    FROM emr_departments WHERE DeptID IS NOT NULL AND Name IS NOT NULL
),
k AS (SELECT Dept_Id, count(*) AS k FROM dim_department GROUP BY Dept_Id),
lines AS (
    SELECT m.*, coalesce(k.k, 1) AS w,
        CASE WHEN age <= 30 THEN 'Current (0-30)' WHEN age <= 60 THEN 'Past Due (31-60)'
             WHEN age <= 90 THEN 'Past Due (61-90)' WHEN age <= 120 THEN 'Past Due (91-120)'
             ELSE 'Past Due (120+)' END AS ar_aging_category
    FROM m LEFT JOIN k ON m.FK_DeptID = k.Dept_Id WHERE bal_u > 0
),
g AS (SELECT ar_aging_category, CAST(sum(w) AS BIGINT) AS claim_count, CAST(sum(bal_u * w) AS HUGEINT) AS ar FROM lines GROUP BY 1),
t AS (SELECT CAST(sum(ar) AS HUGEINT) AS total FROM g)
SELECT ar_aging_category, claim_count, CAST(ar AS DOUBLE) / 10000.0 AS total_ar,
    (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE (CASE WHEN ((ar * 100) < 0) <> ((total) < 0) AND (ar * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(ar * 100) * 100 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100.0 END) AS ar_percentage,
    (CASE WHEN (CAST(claim_count AS HUGEINT) * 10000) IS NULL OR (CAST(claim_count AS HUGEINT) * 10000) = 0 THEN NULL ELSE (CASE WHEN ((ar) < 0) <> ((CAST(claim_count AS HUGEINT) * 10000) < 0) AND (ar) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(ar) * 100 + abs(CAST(claim_count AS HUGEINT) * 10000)) // (2 * abs(CAST(claim_count AS HUGEINT) * 10000)) AS DOUBLE) / 100.0 END) AS avg_outstanding_per_claim
FROM g, t
