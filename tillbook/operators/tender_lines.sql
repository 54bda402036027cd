-- The ledger's tender lines of the listed branches, for any date.
WITH settled AS ${invoice_settlement},
tenders AS (
    SELECT invoice, 'Cash' AS tender, cash AS amount FROM settled
    UNION ALL
    SELECT invoice, mode, sum(amount) FROM ${ledger_payments} WHERE kind = 'other' GROUP BY ALL
    UNION ALL
    SELECT invoice, 'Credit Sale', balance FROM settled
)
SELECT
    pos_profile AS branch, invoice, posted_at,
    concat_ws(' - ', channel, CASE WHEN returned THEN 'Return' END, tender) AS label,
    (CASE WHEN returned AND total > 0 THEN -amount ELSE amount END)::DECIMAL(28, 2) AS amount
FROM tenders
JOIN ${submitted_invoices} USING (invoice)
WHERE tenders.amount > 0 AND pos_profile IN (SELECT name FROM branches)
