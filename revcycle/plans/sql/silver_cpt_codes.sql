-- silver_cpt_codes: DuckDB statement of the job's result over the raw tables.
WITH staged AS (
    SELECT CPTCodes AS cpt_codes, ProcedureCodeCategory AS procedure_code_category, ProcedureCodeDescriptions AS procedure_code_descriptions,
        CodeStatus AS code_status, (CPTCodes IS NULL OR ProcedureCodeDescriptions IS NULL) AS is_quarantined
    FROM cpt_landing
),
batch AS (
    SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY cpt_codes ORDER BY procedure_code_category DESC NULLS LAST,
            procedure_code_descriptions DESC NULLS LAST, code_status DESC NULLS LAST) AS rn
        FROM staged WHERE cpt_codes IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM staged WHERE cpt_codes IS NULL
)
SELECT *, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_insertdate, TIMESTAMPTZ '2026-06-30 00:00:00+00' AS audit_modifieddate, TRUE AS is_current
FROM batch
