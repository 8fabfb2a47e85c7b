WITH visits AS (
    SELECT datasource, PatientID, SRC_EncounterID, EncounterDate,
        coalesce(EncounterDate - lag(EncounterDate) OVER (PARTITION BY datasource, PatientID ORDER BY EncounterDate) >= 30, TRUE) AS opens
    FROM silver_encounters WHERE is_current AND NOT is_quarantined
),
numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY datasource, PatientID ORDER BY EncounterDate RANGE UNBOUNDED PRECEDING) AS episode FROM visits
),
spans AS (
    SELECT datasource, PatientID, episode, min(EncounterDate) AS episode_start, max(EncounterDate) AS episode_end, count(*) AS visit_count
    FROM numbered GROUP BY ALL
),
lines AS (
    SELECT v.datasource, v.PatientID, v.episode, count(*) AS line_count, sum(CAST(Amount AS DECIMAL(18,4))) AS billed, sum(CAST(PaidAmount AS DECIMAL(18,4))) AS collected
    FROM numbered v JOIN fact_transactions f ON f.EncounterID = v.SRC_EncounterID AND f.datasource = v.datasource GROUP BY ALL
)
SELECT s.datasource, s.PatientID, episode_start, episode_end, visit_count, coalesce(line_count, 0) AS line_count,
    CAST(coalesce(billed, 0) AS DOUBLE) AS total_billed, CAST(coalesce(collected, 0) AS DOUBLE) AS total_collected
FROM spans s LEFT JOIN lines l ON l.datasource = s.datasource AND l.PatientID = s.PatientID AND l.episode = s.episode
