SELECT branch, invoice, entry, sales_order, label, amount
FROM ${advances_applied}
WHERE posted_at BETWEEN '2026-01-01 04:00:00' AND '2026-07-01 04:00:00'
