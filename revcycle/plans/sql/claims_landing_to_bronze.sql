-- claims_landing_to_bronze: DuckDB statement of the job's result over the raw tables.
SELECT ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, InsertDate, ModifiedDate, CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a' WHEN contains(source_file, 'hospital2') THEN 'hos-b' END AS datasource FROM claims_landing
