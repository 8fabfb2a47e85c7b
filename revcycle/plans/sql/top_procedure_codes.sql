-- top_procedure_codes: DuckDB statement of the job's result over the raw tables.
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
cpt AS (
    SELECT * FROM (
        SELECT CPTCodes AS cpt_codes, ProcedureCodeDescriptions AS procedure_code_descriptions,
            row_number() OVER (PARTITION BY CPTCodes ORDER BY ProcedureCodeCategory DESC NULLS LAST, ProcedureCodeDescriptions DESC NULLS LAST, CodeStatus DESC NULLS LAST) AS rn
        FROM cpt_landing WHERE CPTCodes IS NOT NULL
    ) WHERE rn = 1 AND procedure_code_descriptions IS NOT NULL
),
descr AS (SELECT cpt_codes, min(procedure_code_descriptions) AS procedure_code_descriptions FROM cpt GROUP BY cpt_codes),
g AS (
    SELECT ProcedureCode, count(*) AS n,
        CAST(sum(CAST(CAST(Amount AS DECIMAL(18,4)) * 10000 AS BIGINT)) AS HUGEINT) AS billed,
        CAST(sum(CAST(CAST(coalesce(PaidAmount, 0) AS DECIMAL(18,4)) * 10000 AS BIGINT)) AS HUGEINT) AS collected
    FROM fact WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE) AND ProcedureCode IS NOT NULL
    GROUP BY ProcedureCode
),
ranked AS (SELECT *, row_number() OVER (ORDER BY billed DESC NULLS LAST, ProcedureCode ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, ProcedureCode, d.procedure_code_descriptions, CAST(n AS BIGINT) AS line_count,
    CAST(billed AS DOUBLE) / 10000.0 AS total_billed, CAST(collected AS DOUBLE) / 10000.0 AS total_collected
FROM ranked LEFT JOIN descr d ON ranked.ProcedureCode = d.cpt_codes
WHERE rk <= 20
