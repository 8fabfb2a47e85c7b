-- claims_stream_ingest: DuckDB statement of the job's result over the raw tables.
WITH bronze AS (
    SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a' WHEN contains(source_file, 'hospital2') THEN 'hos-b' END AS datasource
    FROM claims_landing
),
staged AS (
    SELECT ClaimID || '-' || datasource AS ClaimID, ClaimID AS SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID,
        CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ServiceDate, '%Y-%m-%d') AS DATE) END AS ServiceDate, CASE WHEN regexp_full_match(ClaimDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ClaimDate, '%Y-%m-%d') AS DATE) END AS ClaimDate,
        PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay,
        CASE WHEN regexp_full_match(InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(InsertDate, '%Y-%m-%d') AS DATE) END AS SRC_InsertDate, CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ModifiedDate, '%Y-%m-%d') AS DATE) END AS SRC_ModifiedDate, datasource,
        (ClaimID IS NULL OR TransactionID IS NULL OR PatientID IS NULL OR (CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(ServiceDate, '%Y-%m-%d') AS DATE) END) IS NULL OR datasource IS NULL) AS is_quarantined
    FROM bronze
),
batch AS (
    SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY SRC_ModifiedDate DESC NULLS LAST, ClaimID DESC NULLS LAST, SRC_ClaimID DESC NULLS LAST, TransactionID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, ServiceDate DESC NULLS LAST, ClaimDate DESC NULLS LAST, PayorID DESC NULLS LAST, ClaimAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimStatus DESC NULLS LAST, PayorType DESC NULLS LAST, Deductible DESC NULLS LAST, Coinsurance DESC NULLS LAST, Copay DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM staged WHERE ClaimID IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM staged WHERE ClaimID IS NULL
)
SELECT * FROM batch
