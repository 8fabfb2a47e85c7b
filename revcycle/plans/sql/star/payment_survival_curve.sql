WITH lines AS (
    SELECT PayorID, coalesce(PaidDate <= DATE '2026-06-30', FALSE) AS paid,
        CASE WHEN PaidDate <= DATE '2026-06-30' THEN greatest(PaidDate - ServiceDate, 0) ELSE DATE '2026-06-30' - ServiceDate END AS day
    FROM silver_transactions WHERE is_current AND NOT is_quarantined AND ServiceDate <= DATE '2026-06-30'
),
days AS (
    SELECT d.PayorID, d.day, d.paid_count, (SELECT count(*) FROM lines l WHERE l.PayorID IS NOT DISTINCT FROM d.PayorID AND l.day >= d.day) AS at_risk
    FROM (SELECT PayorID, day, count(*) AS paid_count FROM lines WHERE paid GROUP BY ALL) d
)
SELECT PayorID, day, at_risk, paid_count, product(1 - paid_count / at_risk) OVER (PARTITION BY PayorID ORDER BY day) AS share_unpaid FROM days
