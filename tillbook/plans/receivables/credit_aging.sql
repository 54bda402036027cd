WITH owed AS (
    SELECT
        customer, posting_date, DATE '2026-06-30' - posting_date AS age,
        total - paid + change - (
            SELECT coalesce(sum(amount), 0) FROM ${invoice_allocations} a
            WHERE a.invoice = i.invoice AND entry_date <= '2026-06-30'
        ) AS amount
    FROM ${submitted_invoices} i
    WHERE NOT returned AND posting_date <= '2026-06-30'
)
SELECT
    customer, count(*) AS n_invoices, min(posting_date) AS oldest_date,
    sum(if(age BETWEEN 0 AND 30, amount, 0))::DECIMAL(28, 2) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, amount, 0))::DECIMAL(28, 2) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, amount, 0))::DECIMAL(28, 2) AS days_61_90,
    sum(if(age > 90, amount, 0))::DECIMAL(28, 2) AS days_over_90,
    sum(amount)::DECIMAL(28, 2) AS open_total
FROM owed
WHERE amount > 0
GROUP BY customer
