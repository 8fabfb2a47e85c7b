-- cpt_landing_to_bronze: DuckDB statement of the job's result over the raw tables.
SELECT CPTCodes AS cpt_codes, ProcedureCodeCategory AS procedure_code_category, ProcedureCodeDescriptions AS procedure_code_descriptions, CodeStatus AS code_status FROM cpt_landing
