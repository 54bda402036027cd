-- The invoices of the all-branches report, with the cash that their other tenders leave.
WITH noncash AS (
    SELECT parent AS invoice, sum(amount) AS amount
    FROM till_payments
    WHERE NOT starts_with(mode_of_payment, 'Cash')
    GROUP BY parent
)
SELECT invoice, customer, channel, returned, grand_total, paid - change - coalesce(amount, 0) AS residual_cash
FROM ${submitted_invoices}
LEFT JOIN noncash USING (invoice)
WHERE posted_at BETWEEN '2026-01-01 03:00:00' AND '2026-07-01 03:00:00'
