-- Every pair of a till sum and an entry sum of the invoices in the precedence report.
WITH till_sums AS (
    SELECT parent AS invoice, mode_of_payment AS till_mode, sum(amount) AS till_sum FROM till_payments GROUP BY ALL
),
entry_sums AS (
    SELECT invoice, mode AS entry_mode, sum(allocated_amount) AS entry_sum FROM ${invoice_allocations} GROUP BY ALL
)
SELECT
    pos_profile AS branch, invoice, customer, channel, returned, till_mode, entry_mode,
    channel || ' - ' || coalesce(entry_mode, till_mode, 'Credit Sale') || if(returned, ' (Return)', '') AS label,
    coalesce(entry_sum, till_sum - if(m.type = 'Cash', change, 0), grand_total) AS value
FROM ${submitted_invoices}
LEFT JOIN till_sums USING (invoice)
LEFT JOIN entry_sums USING (invoice)
LEFT JOIN payment_modes m ON m.name = till_mode
WHERE posted_at BETWEEN '2026-01-01 04:00:00' AND '2026-07-01 04:00:00'
  AND pos_profile IN (SELECT name FROM branches)
