WITH decisions AS (
    SELECT ClaimID || '-' || CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a' WHEN contains(source_file, 'hospital2') THEN 'hos-b' END AS claim,
        min(CASE WHEN regexp_full_match(ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ModifiedDate AS DATE) END) AS decided_on
    FROM claims_landing WHERE lower(trim(ClaimStatus)) NOT IN ('', 'pending') GROUP BY claim
),
claims AS (
    SELECT c.PayorID, decided_on, decided_on - ClaimDate AS days, CASE WHEN decided_on IS NULL THEN DATE '2026-06-30' - ClaimDate END AS open_days
    FROM silver_claims c LEFT JOIN decisions d ON c.ClaimID = d.claim WHERE is_current AND NOT is_quarantined
)
SELECT PayorID, count(*) AS claim_count, count(decided_on) AS decided_count, avg(days) AS avg_days, median(days) AS median_days,
    max(open_days) AS oldest_open_days
FROM claims GROUP BY PayorID
