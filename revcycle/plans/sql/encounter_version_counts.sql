-- encounter_version_counts: DuckDB statement of the job's result over the raw tables.
WITH staged AS (
    SELECT EncounterID || '-' || datasource AS EncounterID, EncounterID AS SRC_EncounterID, PatientID, EncounterDate, EncounterType,
        ProviderID, DepartmentID, ProcedureCode, InsertedDate AS SRC_InsertedDate, ModifiedDate AS SRC_ModifiedDate, datasource,
        (EncounterID IS NULL OR PatientID IS NULL) AS is_quarantined
    FROM emr_encounters
),
day_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY EncounterID, SRC_ModifiedDate ORDER BY EncounterID DESC NULLS LAST, SRC_EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST, EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST, DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, SRC_InsertedDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM staged WHERE EncounterID IS NOT NULL
    ) WHERE rn = 1
),
compared AS (
    SELECT *, lag(SRC_ModifiedDate) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS prev_day, lag(SRC_EncounterID) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_SRC_EncounterID, lag(PatientID) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_PatientID, lag(EncounterDate) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_EncounterDate, lag(EncounterType) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_EncounterType, lag(ProviderID) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_ProviderID, lag(DepartmentID) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_DepartmentID, lag(ProcedureCode) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_ProcedureCode, lag(SRC_InsertedDate) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_SRC_InsertedDate, lag(SRC_ModifiedDate) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_SRC_ModifiedDate, lag(datasource) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_datasource, lag(is_quarantined) OVER (PARTITION BY EncounterID ORDER BY SRC_ModifiedDate) AS p_is_quarantined FROM day_rows
),
history AS (
    SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM compared WHERE prev_day IS NULL OR SRC_EncounterID IS DISTINCT FROM p_SRC_EncounterID OR PatientID IS DISTINCT FROM p_PatientID OR EncounterDate IS DISTINCT FROM p_EncounterDate OR EncounterType IS DISTINCT FROM p_EncounterType OR ProviderID IS DISTINCT FROM p_ProviderID OR DepartmentID IS DISTINCT FROM p_DepartmentID OR ProcedureCode IS DISTINCT FROM p_ProcedureCode OR SRC_InsertedDate IS DISTINCT FROM p_SRC_InsertedDate OR SRC_ModifiedDate IS DISTINCT FROM p_SRC_ModifiedDate OR datasource IS DISTINCT FROM p_datasource OR is_quarantined IS DISTINCT FROM p_is_quarantined
    UNION ALL
    SELECT DISTINCT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM staged WHERE EncounterID IS NULL
)
SELECT SRC_EncounterID, datasource, CAST(count(PatientID) AS BIGINT) AS encounter_count FROM history GROUP BY SRC_EncounterID, datasource
