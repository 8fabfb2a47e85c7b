-- emr_incremental_extract: DuckDB statement of the job's result over the raw tables.
SELECT * FROM emr_transactions WHERE datasource = 'hos-a' AND ModifiedDate >= DATE '2026-01-01'
