-- last_watermarks: DuckDB statement of the job's result over the raw tables.
SELECT c.datasource, c.tablename, c.loadtype, c.watermark,
    coalesce(CAST(timezone('UTC', a.last) AS DATE), DATE '1900-01-01') AS last_load_date
FROM load_config c LEFT JOIN (
    SELECT data_source, tablename, max(loaddate) AS last FROM load_audit GROUP BY 1, 2
) a ON c.datasource = a.data_source AND c.tablename = a.tablename
WHERE c.is_active = '1'
