-- scd2_deferred_merge: DuckDB statement of the job's result over the raw tables.
WITH conformed AS (
    SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, datasource FROM patients_hosa
    UNION ALL
    SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, datasource FROM patients_hosb
),
h1_staged AS (
    SELECT PatientID || '-' || datasource AS Patient_Key, PatientID AS SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber,
        Gender, DOB, Address, CAST(ModifiedDate AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
        (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL OR coalesce(lower(FirstName) = 'null', FALSE)) AS is_quarantined
    FROM conformed WHERE ModifiedDate < DATE '2025-01-01'
),
h1_batch AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM h1_staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM h1_staged WHERE Patient_Key IS NULL
),
b2_staged AS (
    SELECT PatientID || '-' || datasource AS Patient_Key, PatientID AS SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber,
        Gender, DOB, Address, CAST(ModifiedDate AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
        (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL OR coalesce(lower(FirstName) = 'null', FALSE)) AS is_quarantined
    FROM conformed WHERE ModifiedDate >= DATE '2025-01-01'
),
b2_batch AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM b2_staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM b2_staged WHERE Patient_Key IS NULL
),
h1 AS (SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS inserted_date, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS modified_date, TRUE AS is_current FROM h1_batch),
kept AS (
    SELECT h.Patient_Key, h.SRC_PatientID, h.FirstName, h.LastName, h.MiddleName, h.SSN, h.PhoneNumber, h.Gender, h.DOB, h.Address, h.SRC_ModifiedDate, h.datasource, h.is_quarantined, h.inserted_date,
        CASE WHEN b.Patient_Key IS NOT NULL AND (h.SRC_PatientID IS DISTINCT FROM b.SRC_PatientID OR h.FirstName IS DISTINCT FROM b.FirstName OR h.LastName IS DISTINCT FROM b.LastName OR h.MiddleName IS DISTINCT FROM b.MiddleName OR h.SSN IS DISTINCT FROM b.SSN OR h.PhoneNumber IS DISTINCT FROM b.PhoneNumber OR h.Gender IS DISTINCT FROM b.Gender OR h.DOB IS DISTINCT FROM b.DOB OR h.Address IS DISTINCT FROM b.Address OR h.SRC_ModifiedDate IS DISTINCT FROM b.SRC_ModifiedDate OR h.datasource IS DISTINCT FROM b.datasource) THEN TIMESTAMPTZ '2026-06-30 00:00:00+00' ELSE h.modified_date END AS modified_date,
        CASE WHEN b.Patient_Key IS NOT NULL AND (h.SRC_PatientID IS DISTINCT FROM b.SRC_PatientID OR h.FirstName IS DISTINCT FROM b.FirstName OR h.LastName IS DISTINCT FROM b.LastName OR h.MiddleName IS DISTINCT FROM b.MiddleName OR h.SSN IS DISTINCT FROM b.SSN OR h.PhoneNumber IS DISTINCT FROM b.PhoneNumber OR h.Gender IS DISTINCT FROM b.Gender OR h.DOB IS DISTINCT FROM b.DOB OR h.Address IS DISTINCT FROM b.Address OR h.SRC_ModifiedDate IS DISTINCT FROM b.SRC_ModifiedDate OR h.datasource IS DISTINCT FROM b.datasource) THEN FALSE ELSE h.is_current END AS is_current
    FROM h1 h LEFT JOIN b2_batch b ON h.Patient_Key = b.Patient_Key
),
added AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS inserted_date, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS modified_date, TRUE AS is_current
    FROM b2_batch b
    WHERE (b.Patient_Key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM h1 h WHERE h.Patient_Key = b.Patient_Key))
       OR (b.Patient_Key IS NULL AND NOT EXISTS (SELECT 1 FROM h1 h WHERE h.Patient_Key IS NULL AND h.Patient_Key IS NOT DISTINCT FROM b.Patient_Key AND h.SRC_PatientID IS NOT DISTINCT FROM b.SRC_PatientID AND h.FirstName IS NOT DISTINCT FROM b.FirstName AND h.LastName IS NOT DISTINCT FROM b.LastName AND h.MiddleName IS NOT DISTINCT FROM b.MiddleName AND h.SSN IS NOT DISTINCT FROM b.SSN AND h.PhoneNumber IS NOT DISTINCT FROM b.PhoneNumber AND h.Gender IS NOT DISTINCT FROM b.Gender AND h.DOB IS NOT DISTINCT FROM b.DOB AND h.Address IS NOT DISTINCT FROM b.Address AND h.SRC_ModifiedDate IS NOT DISTINCT FROM b.SRC_ModifiedDate AND h.datasource IS NOT DISTINCT FROM b.datasource AND h.is_quarantined IS NOT DISTINCT FROM b.is_quarantined))
)
SELECT * FROM kept
UNION ALL
SELECT * FROM added
