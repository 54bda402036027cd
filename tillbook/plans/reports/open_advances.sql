SELECT branch, entry, sales_order, label, amount
FROM ${advances_received}
ANTI JOIN ${applied_advances} USING (branch, entry)
WHERE entry_date BETWEEN '2026-01-01' AND '2026-06-30'
