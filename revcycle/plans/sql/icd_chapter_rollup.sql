-- icd_chapter_rollup: DuckDB statement of the job's result over the raw tables.
WITH RECURSIVE root AS (
    SELECT min(url) AS u FROM icd_nodes WHERE suffix(url, '/root')
),
chapters AS (
    SELECT unnest(n.child) AS url FROM icd_nodes n JOIN root ON n.url = root.u
),
walk(chapter_url, url, depth) AS (
    SELECT url, url, 0 FROM chapters
    UNION ALL
    SELECT w.chapter_url, unnest(n.child), w.depth + 1 FROM walk w JOIN icd_nodes n ON n.url = w.url WHERE w.depth < 10000
),
code_chapter AS (
    SELECT n.code, min(cn.title."@value") AS chapter
    FROM walk w JOIN icd_nodes n ON n.url = w.url JOIN icd_nodes cn ON cn.url = w.chapter_url
    WHERE n.code IS NOT NULL GROUP BY n.code
),
latest AS (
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
lines AS (
    SELECT coalesce(cc.chapter, 'Unclassified') AS chapter,
        CAST(CAST(Amount AS DECIMAL(18,4)) * 10000 AS BIGINT) AS amt_u, CAST(CAST(coalesce(PaidAmount, 0) AS DECIMAL(18,4)) * 10000 AS BIGINT) AS col_u
    FROM fact LEFT JOIN code_chapter cc ON fact.ICDCode = cc.code
    WHERE ServiceDate >= CAST(DATE '2026-06-30' - INTERVAL 12 MONTH AS DATE)
)
SELECT chapter, CAST(count(*) AS BIGINT) AS line_count, CAST(CAST(sum(amt_u) AS HUGEINT) AS DOUBLE) / 10000.0 AS total_billed,
    CAST(CAST(sum(col_u) AS HUGEINT) AS DOUBLE) / 10000.0 AS total_collected
FROM lines GROUP BY chapter
