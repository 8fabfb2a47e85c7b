-- patient_version_counts: DuckDB statement of the job's result over the raw tables.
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
day_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key, SRC_ModifiedDate ORDER BY Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
),
compared AS (
    SELECT *, lag(SRC_ModifiedDate) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS prev_day, lag(SRC_PatientID) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_SRC_PatientID, lag(FirstName) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_FirstName, lag(LastName) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_LastName, lag(MiddleName) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_MiddleName, lag(SSN) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_SSN, lag(PhoneNumber) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_PhoneNumber, lag(Gender) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_Gender, lag(DOB) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_DOB, lag(Address) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_Address, lag(SRC_ModifiedDate) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_SRC_ModifiedDate, lag(datasource) OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate) AS p_datasource FROM day_rows
),
history AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM compared WHERE prev_day IS NULL OR SRC_PatientID IS DISTINCT FROM p_SRC_PatientID OR FirstName IS DISTINCT FROM p_FirstName OR LastName IS DISTINCT FROM p_LastName OR MiddleName IS DISTINCT FROM p_MiddleName OR SSN IS DISTINCT FROM p_SSN OR PhoneNumber IS DISTINCT FROM p_PhoneNumber OR Gender IS DISTINCT FROM p_Gender OR DOB IS DISTINCT FROM p_DOB OR Address IS DISTINCT FROM p_Address OR SRC_ModifiedDate IS DISTINCT FROM p_SRC_ModifiedDate OR datasource IS DISTINCT FROM p_datasource
    UNION ALL
    SELECT DISTINCT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM staged WHERE Patient_Key IS NULL
)
SELECT Patient_Key, CAST(count(*) AS BIGINT) AS record_count FROM history GROUP BY Patient_Key
