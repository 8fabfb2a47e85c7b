-- cross_hospital_patient_links: DuckDB statement of the job's result over the raw tables.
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
),
batch AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM staged WHERE Patient_Key IS NULL
),
dim AS (
    SELECT Patient_Key AS patient_key, SRC_PatientID AS src_patientid, replace(replace(SSN, ' ', ''), '-', '') AS ssn_digits, DOB AS dob, datasource
    FROM batch WHERE NOT is_quarantined
)
SELECT a.patient_key AS patient_key_a, b.patient_key AS patient_key_b, coalesce(a.src_patientid = b.src_patientid, FALSE) AS same_raw_id
FROM dim a JOIN dim b ON a.ssn_digits = b.ssn_digits AND a.dob = b.dob
WHERE a.datasource = 'hos-a' AND b.datasource = 'hos-b' AND a.ssn_digits <> '' AND a.dob IS NOT NULL
