-- orphan_references_check: DuckDB statement of the job's result over the raw tables.
WITH RECURSIVE walk(url, depth) AS (
    SELECT min(url), 0 FROM icd_nodes WHERE suffix(url, '/root')
    UNION ALL
    SELECT unnest(n.child), w.depth + 1 FROM walk w JOIN icd_nodes n ON n.url = w.url WHERE w.depth < 10000
),
icd_extract AS (
    SELECT n.code AS icd_code, 'ICD-10' AS icd_code_type, n.title."@value" AS code_description,
        DATE '2026-06-30' AS inserted_date, DATE '2026-06-30' AS updated_date, TRUE AS is_current_flag
    FROM walk w JOIN icd_nodes n ON n.url = w.url
    WHERE n.child IS NULL AND n.code IS NOT NULL AND n.title."@value" IS NOT NULL
),
icd_codes_table AS (
    SELECT icd_code, 'ICD-10' AS icd_code_type, max(code_description) AS code_description,
        DATE '2026-06-30' AS inserted_date, DATE '2026-06-30' AS updated_date, TRUE AS is_current_flag
    FROM icd_extract GROUP BY icd_code
),
p_conformed AS (
    SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, datasource FROM patients_hosa
    UNION ALL
    SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, datasource FROM patients_hosb
),
p_staged AS (
    SELECT PatientID || '-' || datasource AS Patient_Key, PatientID AS SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber,
        Gender, DOB, Address, CAST(ModifiedDate AS TIMESTAMP) AS SRC_ModifiedDate, datasource,
        (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL OR coalesce(lower(FirstName) = 'null', FALSE)) AS is_quarantined
    FROM p_conformed
),
p_batch AS (
    SELECT Patient_Key, SRC_PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, SRC_ModifiedDate, datasource, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST, Patient_Key DESC NULLS LAST, SRC_PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
        FROM p_staged WHERE Patient_Key IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM p_staged WHERE Patient_Key IS NULL
),
c_staged AS (
    SELECT CPTCodes AS cpt_codes, ProcedureCodeCategory AS procedure_code_category, ProcedureCodeDescriptions AS procedure_code_descriptions,
        CodeStatus AS code_status, (CPTCodes IS NULL OR ProcedureCodeDescriptions IS NULL) AS is_quarantined
    FROM cpt_landing
),
c_batch AS (
    SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY cpt_codes ORDER BY procedure_code_category DESC NULLS LAST,
            procedure_code_descriptions DESC NULLS LAST, code_status DESC NULLS LAST) AS rn
        FROM c_staged WHERE cpt_codes IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM c_staged WHERE cpt_codes IS NULL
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
refs AS (
    SELECT DISTINCT 'encounter' AS reference, EncounterID AS k1, datasource AS k2 FROM emr_encounters
    UNION ALL SELECT DISTINCT 'patient', Patient_Key, '' FROM p_batch WHERE NOT is_quarantined
    UNION ALL SELECT DISTINCT 'provider', ProviderID, '' FROM emr_providers WHERE ProviderID IS NOT NULL AND DeptID IS NOT NULL
    UNION ALL SELECT DISTINCT 'department', DeptID || '-' || datasource, '' FROM emr_departments WHERE DeptID IS NOT NULL AND Name IS NOT NULL
    UNION ALL SELECT DISTINCT 'procedure', cpt_codes, '' FROM c_batch WHERE NOT is_quarantined
    UNION ALL SELECT DISTINCT 'diagnosis', icd_code, '' FROM icd_codes_table WHERE is_current_flag
    UNION ALL SELECT DISTINCT 'claim', ClaimID,
        CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a' WHEN contains(source_file, 'hospital2') THEN 'hos-b' END FROM claims_landing
),
line_refs AS (
    SELECT 'encounter' AS reference, EncounterID AS k1, datasource AS k2, Amount FROM fact
    UNION ALL SELECT 'patient', FK_PatientID, '', Amount FROM fact
    UNION ALL SELECT 'provider', FK_ProviderID, '', Amount FROM fact
    UNION ALL SELECT 'department', FK_DeptID, '', Amount FROM fact
    UNION ALL SELECT 'procedure', ProcedureCode, '', Amount FROM fact
    UNION ALL SELECT 'diagnosis', ICDCode, '', Amount FROM fact
    UNION ALL SELECT 'claim', ClaimID, datasource, Amount FROM fact
),
checked AS (
    SELECT l.reference, l.Amount, EXISTS (SELECT 1 FROM refs r WHERE r.reference = l.reference AND r.k1 = l.k1 AND r.k2 = l.k2) AS found
    FROM line_refs l
),
names AS (SELECT * FROM (VALUES ('encounter'), ('patient'), ('provider'), ('department'), ('procedure'), ('diagnosis'), ('claim')) t(reference)),
agg AS (
    SELECT reference, count(*) AS checked_rows, count(*) FILTER (WHERE NOT found) AS missing_rows,
        CAST(sum(CAST(CAST(Amount AS DECIMAL(18,4)) * 10000 AS BIGINT)) FILTER (WHERE NOT found) AS HUGEINT) AS missing_u
    FROM checked GROUP BY reference
)
SELECT names.reference, CAST(coalesce(agg.checked_rows, 0) AS BIGINT) AS checked_rows, CAST(coalesce(agg.missing_rows, 0) AS BIGINT) AS missing_rows,
    CAST(agg.missing_u AS DOUBLE) / 10000.0 AS missing_amount
FROM names LEFT JOIN agg ON names.reference = agg.reference
