-- npi_registry_extract: DuckDB statement of the job's result over the raw tables.
WITH wanted AS (
    SELECT DISTINCT r.number AS number FROM (SELECT unnest(results) AS r FROM npi_responses WHERE request_kind = 'search')
    WHERE r.number IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY requested_number ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) AS rn
        FROM npi_responses WHERE request_kind = 'detail' AND requested_number IS NOT NULL
    ) WHERE rn = 1
),
results AS (
    SELECT unnest(l.results) AS r FROM latest l JOIN wanted w ON w.number = l.requested_number
),
extract AS (
    SELECT r.number AS npi_id,
        coalesce(CASE WHEN r.enumeration_type = 'NPI-1' THEN r.basic.first_name ELSE r.basic.authorized_official_first_name END, '') AS first_name,
        coalesce(CASE WHEN r.enumeration_type = 'NPI-1' THEN r.basic.last_name ELSE r.basic.authorized_official_last_name END, '') AS last_name,
        coalesce(r.basic.authorized_official_title_or_position, '') AS position,
        coalesce(r.basic.organization_name, '') AS organisation_name,
        coalesce(r.basic.last_updated, '') AS last_updated,
        DATE '2026-06-30' AS refreshed_at
    FROM results
)
SELECT * FROM extract
