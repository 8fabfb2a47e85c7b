-- transaction_history_replay: DuckDB statement of the job's result over the raw tables.
WITH staged AS (
    SELECT TransactionID || '-' || datasource AS TransactionID, TransactionID AS SRC_TransactionID, EncounterID, PatientID, ProviderID,
        DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode,
        LineOfBusiness, MedicaidID, MedicareID, InsertDate AS SRC_InsertDate, ModifiedDate AS SRC_ModifiedDate, datasource,
        (TransactionID IS NULL OR EncounterID IS NULL OR PatientID IS NULL OR VisitDate IS NULL) AS is_quarantined
    FROM emr_transactions
),
day_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY TransactionID, SRC_ModifiedDate ORDER BY SRC_ModifiedDate DESC NULLS LAST, SRC_TransactionID DESC NULLS LAST, EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, VisitDate DESC NULLS LAST, ServiceDate DESC NULLS LAST, PaidDate DESC NULLS LAST, VisitType DESC NULLS LAST, Amount DESC NULLS LAST, AmountType DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimID DESC NULLS LAST, PayorID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, ICDCode DESC NULLS LAST, LineOfBusiness DESC NULLS LAST, MedicaidID DESC NULLS LAST, MedicareID DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST) AS rn
        FROM staged WHERE TransactionID IS NOT NULL
    ) WHERE rn = 1
),
compared AS (
    SELECT *, lag(SRC_ModifiedDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS prev_day, lag(SRC_TransactionID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_SRC_TransactionID, lag(EncounterID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_EncounterID, lag(PatientID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_PatientID, lag(ProviderID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_ProviderID, lag(DeptID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_DeptID, lag(VisitDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_VisitDate, lag(ServiceDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_ServiceDate, lag(PaidDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_PaidDate, lag(VisitType) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_VisitType, lag(Amount) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_Amount, lag(AmountType) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_AmountType, lag(PaidAmount) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_PaidAmount, lag(ClaimID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_ClaimID, lag(PayorID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_PayorID, lag(ProcedureCode) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_ProcedureCode, lag(ICDCode) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_ICDCode, lag(LineOfBusiness) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_LineOfBusiness, lag(MedicaidID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_MedicaidID, lag(MedicareID) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_MedicareID, lag(SRC_InsertDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_SRC_InsertDate, lag(SRC_ModifiedDate) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_SRC_ModifiedDate, lag(datasource) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_datasource, lag(is_quarantined) OVER (PARTITION BY TransactionID ORDER BY SRC_ModifiedDate) AS p_is_quarantined FROM day_rows
),
versions AS (
    SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, CAST(SRC_ModifiedDate AS TIMESTAMP) AS stamp FROM compared WHERE prev_day IS NULL OR SRC_TransactionID IS DISTINCT FROM p_SRC_TransactionID OR EncounterID IS DISTINCT FROM p_EncounterID OR PatientID IS DISTINCT FROM p_PatientID OR ProviderID IS DISTINCT FROM p_ProviderID OR DeptID IS DISTINCT FROM p_DeptID OR VisitDate IS DISTINCT FROM p_VisitDate OR ServiceDate IS DISTINCT FROM p_ServiceDate OR PaidDate IS DISTINCT FROM p_PaidDate OR VisitType IS DISTINCT FROM p_VisitType OR Amount IS DISTINCT FROM p_Amount OR AmountType IS DISTINCT FROM p_AmountType OR PaidAmount IS DISTINCT FROM p_PaidAmount OR ClaimID IS DISTINCT FROM p_ClaimID OR PayorID IS DISTINCT FROM p_PayorID OR ProcedureCode IS DISTINCT FROM p_ProcedureCode OR ICDCode IS DISTINCT FROM p_ICDCode OR LineOfBusiness IS DISTINCT FROM p_LineOfBusiness OR MedicaidID IS DISTINCT FROM p_MedicaidID OR MedicareID IS DISTINCT FROM p_MedicareID OR SRC_InsertDate IS DISTINCT FROM p_SRC_InsertDate OR SRC_ModifiedDate IS DISTINCT FROM p_SRC_ModifiedDate OR datasource IS DISTINCT FROM p_datasource OR is_quarantined IS DISTINCT FROM p_is_quarantined
),
keyed AS (
    SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, stamp AS audit_insertdate,
        coalesce(lead(stamp) OVER (PARTITION BY TransactionID ORDER BY stamp), stamp) AS audit_modifieddate,
        lead(stamp) OVER (PARTITION BY TransactionID ORDER BY stamp) IS NULL AS is_current
    FROM versions
),
null_rows AS (
    SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, CAST(min(SRC_ModifiedDate) AS TIMESTAMP) AS audit_insertdate, CAST(min(SRC_ModifiedDate) AS TIMESTAMP) AS audit_modifieddate,
        TRUE AS is_current
    FROM staged WHERE TransactionID IS NULL GROUP BY ALL
)
SELECT * FROM keyed
UNION ALL
SELECT * FROM null_rows
