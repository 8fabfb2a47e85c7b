-- quarantine_review: DuckDB statement of the job's result over the raw tables.
WITH conformed AS (
    SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, datasource FROM patients_hosa
    UNION ALL
    SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, datasource FROM patients_hosb
),
staged AS (
    SELECT PatientID || '-' || datasource AS Patient_Key, PatientID AS SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber,
        Gender, DOB, Address, CAST(ModifiedDate AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
        (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL OR coalesce(lower(FirstName) = 'null', FALSE)) AS is_quarantined
    FROM conformed
)
SELECT * FROM staged
