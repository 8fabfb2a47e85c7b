-- rows_per_source: DuckDB statement of the job's result over the raw tables.
SELECT CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a' WHEN contains(source_file, 'hospital2') THEN 'hos-b' END AS datasource, count(*) AS row_count FROM claims_landing GROUP BY 1
