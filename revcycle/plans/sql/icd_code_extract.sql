-- icd_code_extract: DuckDB statement of the job's result over the raw tables.
WITH RECURSIVE walk(url, depth) AS (
    SELECT min(url), 0 FROM icd_nodes WHERE suffix(url, '/root')
    UNION ALL
    SELECT unnest(n.child), w.depth + 1 FROM walk w JOIN icd_nodes n ON n.url = w.url WHERE w.depth < 10000
),
extract AS (
    SELECT n.code AS icd_code, 'ICD-10' AS icd_code_type, n.title."@value" AS code_description,
        DATE '2026-06-30' AS inserted_date, DATE '2026-06-30' AS updated_date, TRUE AS is_current_flag
    FROM walk w JOIN icd_nodes n ON n.url = w.url
    WHERE n.child IS NULL AND n.code IS NOT NULL AND n.title."@value" IS NOT NULL
)
SELECT * FROM extract
