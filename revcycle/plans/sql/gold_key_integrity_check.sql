-- gold_key_integrity_check: DuckDB statement of the job's result over the raw tables.
WITH conformed AS (
    SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, datasource FROM patients_hosa
    UNION ALL
    SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, datasource FROM patients_hosb
),
patients_staged AS (
    SELECT PatientID || '-' || datasource AS Patient_Key, PatientID AS SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber,
        Gender, DOB, Address, CAST(ModifiedDate AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
        (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL OR coalesce(lower(FirstName) = 'null', FALSE)) AS is_quarantined
    FROM conformed
),
patients_batch AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM patients_staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM patients_staged WHERE Patient_Key IS NULL
),
dim_patient AS (SELECT Patient_Key AS patient_key FROM patients_batch WHERE NOT is_quarantined),
dim_provider AS (
    SELECT ProviderID FROM (SELECT DISTINCT * FROM emr_providers) WHERE ProviderID IS NOT NULL AND DeptID IS NOT NULL
),
dim_department AS (
    SELECT Dept_Id FROM (
        SELECT DISTINCT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource
        FROM emr_departments WHERE DeptID IS NOT NULL AND Name IS NOT NULL
    )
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
dims AS (
    SELECT 'FK_PatientID' AS foreign_key, patient_key AS k FROM dim_patient
    UNION ALL SELECT 'FK_ProviderID', ProviderID FROM dim_provider
    UNION ALL SELECT 'FK_DeptID', Dept_Id FROM dim_department
),
dim_counts AS (SELECT foreign_key, k, count(*) AS n FROM dims WHERE k IS NOT NULL GROUP BY ALL),
fact_keys AS (
    SELECT 'FK_PatientID' AS foreign_key, FK_PatientID AS k FROM fact
    UNION ALL SELECT 'FK_ProviderID', FK_ProviderID FROM fact
    UNION ALL SELECT 'FK_DeptID', FK_DeptID FROM fact
),
fk AS (
    SELECT f.foreign_key, count(*) AS fact_rows, count(*) FILTER (WHERE f.k IS NULL) AS null_keys,
        count(*) FILTER (WHERE f.k IS NOT NULL AND d.n IS NULL) AS orphan_rows,
        count(*) FILTER (WHERE d.n > 1) AS multiplied_rows
    FROM fact_keys f LEFT JOIN dim_counts d ON f.foreign_key = d.foreign_key AND f.k = d.k
    GROUP BY f.foreign_key
),
rep AS (SELECT foreign_key, count(*) FILTER (WHERE n > 1) AS repeated_dim_keys FROM dim_counts GROUP BY foreign_key),
names AS (SELECT * FROM (VALUES ('FK_PatientID'), ('FK_ProviderID'), ('FK_DeptID')) t(foreign_key))
SELECT names.foreign_key, CAST(coalesce(fk.fact_rows, 0) AS BIGINT) AS fact_rows, CAST(coalesce(fk.null_keys, 0) AS BIGINT) AS null_keys,
    CAST(coalesce(fk.orphan_rows, 0) AS BIGINT) AS orphan_rows, CAST(coalesce(rep.repeated_dim_keys, 0) AS BIGINT) AS repeated_dim_keys,
    CAST(coalesce(fk.multiplied_rows, 0) AS BIGINT) AS multiplied_rows
FROM names LEFT JOIN fk ON names.foreign_key = fk.foreign_key LEFT JOIN rep ON names.foreign_key = rep.foreign_key
