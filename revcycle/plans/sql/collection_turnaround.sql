-- collection_turnaround: DuckDB statement of the job's result over the raw tables.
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
dim_provider AS (
    SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
    FROM (SELECT DISTINCT * FROM emr_providers) WHERE ProviderID IS NOT NULL AND DeptID IS NOT NULL
),
kd AS (SELECT Dept_Id, count(*) AS k FROM dim_department GROUP BY Dept_Id),
kp AS (SELECT ProviderID, count(*) AS k FROM dim_provider GROUP BY ProviderID),
lines AS (
    SELECT m.*, coalesce(kd.k, 1) * coalesce(kp.k, 1) AS w,
        CASE WHEN PaidDate IS NULL THEN 'Unpaid' WHEN lag <= 30 THEN '0-30 days' WHEN lag <= 60 THEN '31-60 days'
             WHEN lag <= 90 THEN '61-90 days' ELSE '90+ days' END AS aging_bucket,
        CASE WHEN PaidDate IS NULL THEN age ELSE lag END AS days
    FROM m LEFT JOIN kd ON m.FK_DeptID = kd.Dept_Id LEFT JOIN kp ON m.FK_ProviderID = kp.ProviderID
    WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE)
),
g AS (
    SELECT aging_bucket, CAST(sum(w) AS BIGINT) AS n, CAST(sum(amt_u * w) AS HUGEINT) AS billed,
        CAST(sum(col_u * w) AS HUGEINT) AS collected, CAST(sum(days * w) AS HUGEINT) AS day_sum,
        CAST(sum(CASE WHEN days IS NOT NULL THEN w ELSE 0 END) AS HUGEINT) AS day_n
    FROM lines GROUP BY 1
)
SELECT aging_bucket, n AS transaction_count, CAST(billed AS DOUBLE) / 10000.0 AS total_billed, CAST(collected AS DOUBLE) / 10000.0 AS total_collected,
    (CASE WHEN (billed) IS NULL OR (billed) = 0 THEN NULL ELSE (CASE WHEN ((collected * 100) < 0) <> ((billed) < 0) AND (collected * 100) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(collected * 100) * 100 + abs(billed)) // (2 * abs(billed)) AS DOUBLE) / 100.0 END) AS collection_rate, (CASE WHEN (day_n) IS NULL OR (day_n) = 0 THEN NULL ELSE (CASE WHEN ((day_sum) < 0) <> ((day_n) < 0) AND (day_sum) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(day_sum) * 10 + abs(day_n)) // (2 * abs(day_n)) AS DOUBLE) / 10.0 END) AS avg_days_to_payment
FROM g
