WITH delays AS (
    SELECT *, epoch_us(modified) - epoch_us(business_date + INTERVAL 28 HOUR) AS delay
    FROM ${submitted_invoices}
    WHERE posted_at IS NOT NULL
)
SELECT
    pos_profile, business_date, count(*) AS n_invoices, count(*) FILTER (delay > 0) AS n_late,
    (sum(total) FILTER (delay > 0))::DECIMAL(28, 2) AS late_total, max(delay) // 1000000 AS max_delay_seconds
FROM delays
GROUP BY pos_profile, business_date
HAVING n_late > 0
