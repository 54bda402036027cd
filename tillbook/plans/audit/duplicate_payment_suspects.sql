WITH shares AS (
    SELECT invoice, entry, mode, entry_date, sum(amount)::DECIMAL(28, 2) AS amount
    FROM ${invoice_allocations}
    GROUP BY invoice, entry, mode, entry_date
)
SELECT
    i.invoice, a.entry AS entry_a, b.entry AS entry_b, a.amount, abs(a.entry_date - b.entry_date)::INT AS days_apart,
    abs(paid - change + (SELECT sum(s.amount) FROM shares s WHERE s.invoice = i.invoice)) > abs(total) AS overpaid
FROM ${submitted_invoices} i
JOIN shares a ON a.invoice = i.invoice
JOIN shares b ON b.invoice = i.invoice AND a.entry < b.entry
WHERE a.amount = b.amount AND a.amount <> 0 AND a.mode IS NOT DISTINCT FROM b.mode AND days_apart <= 3
