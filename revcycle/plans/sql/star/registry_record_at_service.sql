WITH numbers AS (
    SELECT ProviderID, CAST(min(NPI) AS VARCHAR) AS npi_id FROM dim_provider GROUP BY ProviderID
),
records AS (
    SELECT f.TransactionID, r.*, row_number() OVER (PARTITION BY f.TransactionID ORDER BY r.extract_date DESC, r.record_id DESC) AS rn
    FROM fact_transactions f JOIN numbers n ON n.ProviderID = f.FK_ProviderID JOIN registry_extracts r ON r.number = n.npi_id AND r.extract_date <= f.ServiceDate
)
SELECT f.TransactionID, f.ServiceDate, n.npi_id, r.record_id, r.extract_date, r.enumeration_type,
    list_min(list_transform(list_filter(r.taxonomies, lambda t: t."primary"), lambda t: t.code)) AS taxonomy_code
FROM fact_transactions f LEFT JOIN numbers n ON n.ProviderID = f.FK_ProviderID LEFT JOIN records r ON r.TransactionID = f.TransactionID AND r.rn = 1
