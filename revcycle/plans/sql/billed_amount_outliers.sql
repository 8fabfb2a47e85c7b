-- billed_amount_outliers: DuckDB statement of the job's result over the raw tables.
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
lines AS (SELECT TransactionID, ProcedureCode, Amount FROM fact WHERE Amount IS NOT NULL),
pos AS (
    SELECT ProcedureCode, Amount, row_number() OVER (PARTITION BY ProcedureCode ORDER BY Amount) AS rn,
        count(*) OVER (PARTITION BY ProcedureCode) AS n
    FROM lines
),
med AS (
    SELECT ProcedureCode, (max(Amount) FILTER (WHERE rn = (n + 1) // 2) + max(Amount) FILTER (WHERE rn = n // 2 + 1)) / 2 AS median_amount
    FROM pos GROUP BY ProcedureCode
),
dev AS (
    SELECT l.ProcedureCode, abs(l.Amount - m.median_amount) AS d FROM lines l JOIN med m ON l.ProcedureCode IS NOT DISTINCT FROM m.ProcedureCode
),
dpos AS (
    SELECT ProcedureCode, d, row_number() OVER (PARTITION BY ProcedureCode ORDER BY d) AS rn,
        count(*) OVER (PARTITION BY ProcedureCode) AS n
    FROM dev
),
mad AS (
    SELECT ProcedureCode, (max(d) FILTER (WHERE rn = (n + 1) // 2) + max(d) FILTER (WHERE rn = n // 2 + 1)) / 2 AS mad
    FROM dpos GROUP BY ProcedureCode
),
scored AS (
    SELECT l.TransactionID, l.ProcedureCode, l.Amount, m.median_amount, (l.Amount - m.median_amount) / (1.4826 * a.mad) AS robust_z
    FROM lines l JOIN med m ON l.ProcedureCode IS NOT DISTINCT FROM m.ProcedureCode JOIN mad a ON l.ProcedureCode IS NOT DISTINCT FROM a.ProcedureCode
    WHERE a.mad > 0
)
SELECT TransactionID, ProcedureCode, Amount, median_amount, robust_z FROM scored WHERE abs(robust_z) > 3.5
