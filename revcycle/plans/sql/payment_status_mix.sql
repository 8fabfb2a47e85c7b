-- payment_status_mix: DuckDB statement of the job's result over the raw tables.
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
cpt AS (
    SELECT CPTCodes AS cpt_codes, count(*) AS k FROM (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY CPTCodes ORDER BY ProcedureCodeCategory DESC NULLS LAST,
                ProcedureCodeDescriptions DESC NULLS LAST, CodeStatus DESC NULLS LAST) AS rn
            FROM cpt_landing WHERE CPTCodes IS NOT NULL
        ) WHERE rn = 1 AND ProcedureCodeDescriptions IS NOT NULL
    ) GROUP BY 1
),
-- the diagnosis dimension holds one row per code, so its join never repeats a line
kd AS (SELECT Dept_Id, count(*) AS k FROM dim_department GROUP BY Dept_Id),
lines AS (
    SELECT m.*, coalesce(cpt.k, 1) * coalesce(kd.k, 1) AS w,
        CASE WHEN PaidAmount IS NULL OR PaidAmount = 0 THEN 'Unpaid' WHEN PaidAmount < Amount THEN 'Partial Payment'
             ELSE 'Full Payment' END AS payment_status
    FROM m LEFT JOIN cpt ON m.ProcedureCode = cpt.cpt_codes
        LEFT JOIN kd ON m.FK_DeptID = kd.Dept_Id
    WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE)
),
g AS (
    SELECT payment_status, CAST(sum(w) AS HUGEINT) AS n, CAST(sum(amt_u * w) AS HUGEINT) AS amount,
        CAST(sum(CAST(CAST(PaidAmount AS DECIMAL(18,4)) * 10000 AS BIGINT) * w) AS HUGEINT) AS paid,
        CAST(sum(age * w) AS HUGEINT) AS age_sum, CAST(sum(CASE WHEN age IS NOT NULL THEN w ELSE 0 END) AS HUGEINT) AS age_n
    FROM lines GROUP BY 1
),
t AS (SELECT CAST(sum(n) AS HUGEINT) AS total FROM g)
SELECT payment_status, CAST(n AS BIGINT) AS claim_count, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE (CASE WHEN ((n * 100) < 0) <> ((total) < 0) AND (n * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(n * 100) * 100 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100.0 END) AS percentage,
    CAST(amount AS DOUBLE) / 10000.0 AS total_amount, CAST(paid AS DOUBLE) / 10000.0 AS total_paid, (CASE WHEN (age_n) IS NULL OR (age_n) = 0 THEN NULL ELSE (CASE WHEN ((age_sum) < 0) <> ((age_n) < 0) AND (age_sum) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(age_sum) * 10 + abs(age_n)) // (2 * abs(age_n)) AS DOUBLE) / 10.0 END) AS avg_days_outstanding
FROM g, t
