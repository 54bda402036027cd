WITH ledger_lines AS (
    SELECT invoice, amount FROM ${ledger_tender_lines}
    UNION ALL
    SELECT invoice, amount FROM ${applied_advances}
)
SELECT
    invoice, pos_profile AS branch, count(amount) AS n_lines, -abs(total) AS expected,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ledger_amount, (ledger_amount - expected)::DECIMAL(28, 2) AS overstated
FROM ${submitted_invoices}
LEFT JOIN ledger_lines USING (invoice)
WHERE returned
  AND pos_profile IN (SELECT name FROM branches)
  AND posted_at BETWEEN '2026-01-01 04:00:00' AND '2026-07-01 04:00:00'
GROUP BY invoice, pos_profile, total
HAVING overstated <> 0
