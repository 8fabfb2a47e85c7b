-- provider_npi_reconciliation: DuckDB statement of the job's result over the raw tables.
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
),
batch AS (
    SELECT npi_id, first_name, last_name, position, organisation_name, last_updated FROM (
        SELECT *, row_number() OVER (PARTITION BY npi_id ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, position DESC NULLS LAST, organisation_name DESC NULLS LAST, last_updated DESC NULLS LAST) AS rn FROM extract WHERE npi_id IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT DISTINCT npi_id, first_name, last_name, position, organisation_name, last_updated FROM extract WHERE npi_id IS NULL
),
dim_npi AS (SELECT npi_id, first_name, last_name FROM batch),
providers AS (
    SELECT row_number() OVER () AS row_id, ProviderID, FirstName, LastName, NPI
    FROM (SELECT DISTINCT * FROM emr_providers) WHERE ProviderID IS NOT NULL AND DeptID IS NOT NULL
),
matched AS (
    SELECT p.row_id, p.ProviderID, p.NPI, count(n.npi_id) > 0 AS npi_found,
        coalesce(bool_or(lower(trim(n.first_name)) <> '' AND lower(trim(n.last_name)) <> ''
            AND lower(trim(p.FirstName)) = lower(trim(n.first_name)) AND lower(trim(p.LastName)) = lower(trim(n.last_name))), FALSE) AS any_match
    FROM providers p LEFT JOIN dim_npi n ON CAST(p.NPI AS VARCHAR) = n.npi_id
    GROUP BY p.row_id, p.ProviderID, p.NPI
)
SELECT ProviderID, CAST(NPI AS BIGINT) AS NPI, npi_found, CASE WHEN npi_found THEN any_match END AS name_match FROM matched
