-- active_load_configs: DuckDB statement of the job's result over the raw tables.
SELECT * FROM load_config WHERE is_active = '1'
