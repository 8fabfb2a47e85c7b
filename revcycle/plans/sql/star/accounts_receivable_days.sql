WITH months AS (
    SELECT last_day(CAST(m AS DATE)) AS snapshot_date FROM generate_series(DATE '2022-03-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
),
at_month_end AS (
    SELECT f.datasource, m.snapshot_date,
        CASE WHEN ServiceDate > m.snapshot_date THEN 0 WHEN PaidDate <= m.snapshot_date THEN Amount - coalesce(PaidAmount, 0) ELSE Amount END AS balance,
        CASE WHEN ServiceDate BETWEEN m.snapshot_date - 89 AND m.snapshot_date THEN Amount END AS billed
    FROM fact_transactions f CROSS JOIN months m
),
totals AS (
    SELECT datasource, snapshot_date, CAST(coalesce(sum(CAST(balance AS DECIMAL(18,4))) FILTER (WHERE round(balance, 4) > 0), 0) AS DOUBLE) AS total_ar,
        CAST(coalesce(sum(CAST(billed AS DECIMAL(18,4))), 0) AS DOUBLE) AS billed_90_days
    FROM at_month_end GROUP BY ALL
)
SELECT datasource, snapshot_date, total_ar, billed_90_days, total_ar / (nullif(billed_90_days, 0) / 90) AS ar_days FROM totals
