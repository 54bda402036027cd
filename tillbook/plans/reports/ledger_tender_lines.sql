SELECT branch, invoice, label, amount
FROM ${tender_lines}
WHERE posted_at BETWEEN '2026-01-01 04:00:00' AND '2026-07-01 04:00:00'
