-- silver_encounters: DuckDB statement of the job's result over the raw tables.
WITH staged AS (
    SELECT EncounterID || '-' || datasource AS EncounterID, EncounterID AS SRC_EncounterID, PatientID, EncounterDate, EncounterType,
        ProviderID, DepartmentID, ProcedureCode, InsertedDate AS SRC_InsertedDate, ModifiedDate AS SRC_ModifiedDate, datasource,
        (EncounterID IS NULL OR PatientID IS NULL) AS is_quarantined
    FROM emr_encounters
),
batch AS (
    SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate DESC NULLS LAST, EncounterID DESC NULLS LAST, SRC_EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST, EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST, DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, SRC_InsertedDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM staged WHERE EncounterID IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM staged WHERE EncounterID IS NULL
)
SELECT *, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_insertdate, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_modifieddate, TRUE AS is_current
FROM batch
