WITH entries AS (
    SELECT FK_PatientID AS patient, TransactionID AS line, CAST(round(CAST(Amount AS DECIMAL(28,8)), 2) * 100 AS BIGINT) AS cents, ServiceDate AS dated
    FROM fact_transactions
    UNION ALL
    SELECT FK_PatientID, TransactionID, -CAST(round(CAST(PaidAmount AS DECIMAL(28,8)), 2) * 100 AS BIGINT), PaidDate FROM fact_transactions
),
spans AS (
    SELECT patient, line, cents > 0 AS debt, sum(abs(cents)) OVER w - abs(cents) AS low, sum(abs(cents)) OVER w AS high
    FROM entries WHERE cents <> 0
    WINDOW w AS (PARTITION BY patient, cents > 0 ORDER BY dated NULLS LAST, line, abs(cents) ROWS UNBOUNDED PRECEDING)
)
SELECT c.patient AS patient_key, c.line AS paying_line, d.line AS settled_line, CAST(sum(least(c.high, d.high) - greatest(c.low, d.low)) AS BIGINT) AS cents
FROM spans c JOIN spans d ON c.patient = d.patient AND NOT c.debt AND d.debt AND c.low < d.high AND d.low < c.high
GROUP BY ALL
