-- cash_flow_projection: DuckDB statement of the job's result over the raw tables.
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
bands AS (
    SELECT * FROM (VALUES ('Next 30 Days', 1, 75), ('Next 30-60 Days', 2, 50), ('Beyond 60 Days', 3, 25)) AS b(collection_period, band, factor)
),
lines AS (
    SELECT bal_u, CASE WHEN age <= 60 THEN 1 WHEN age <= 90 THEN 2 WHEN age > 90 THEN 3 END AS band
    FROM m WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 6 MONTH AS DATE) AND bal_u > 0
),
g AS (SELECT band, count(*) AS n, CAST(sum(bal_u) AS HUGEINT) AS s FROM lines GROUP BY 1)
SELECT b.collection_period, CAST(coalesce(g.n, 0) AS BIGINT) AS eligible_claims, CAST(g.s AS DOUBLE) / 10000.0 AS potential_collections,
    (CASE WHEN (1000000) IS NULL OR (1000000) = 0 THEN NULL ELSE (CASE WHEN ((g.s * b.factor) < 0) <> ((1000000) < 0) AND (g.s * b.factor) <> 0 THEN -1 ELSE 1 END) * CAST((2 * abs(g.s * b.factor) * 100 + abs(1000000)) // (2 * abs(1000000)) AS DOUBLE) / 100.0 END) AS projected_collections
FROM bands b LEFT JOIN g ON b.band = g.band
