WITH sales AS (
    SELECT
        invoice, posting_date, month, channel, total - paid + change AS owed,
        unnest([0, 7, 14, 30, 60, 90]) AS within_days
    FROM ${submitted_invoices}
    WHERE NOT returned AND posting_date IS NOT NULL AND total - paid + change > 0
),
parts AS (
    SELECT month, channel, within_days, owed, least(owed, greatest(0, coalesce(sum(amount), 0))) AS part
    FROM sales s
    LEFT JOIN ${invoice_allocations} a ON a.invoice = s.invoice AND entry_date <= posting_date + within_days
    GROUP BY s.invoice, month, channel, within_days, owed
)
SELECT
    month, channel, within_days, count(*) AS n_invoices,
    sum(owed)::DECIMAL(28, 2) AS credit, sum(part)::DECIMAL(28, 2) AS collected,
    count(*) FILTER (part = owed) AS n_settled, collected::DOUBLE / credit::DOUBLE AS collected_share
FROM parts
GROUP BY month, channel, within_days
