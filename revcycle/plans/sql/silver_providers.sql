-- silver_providers: DuckDB statement of the job's result over the raw tables.
SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, NPI, datasource, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined FROM emr_providers
