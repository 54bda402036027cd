WITH sums AS (
    SELECT
        invoice, pos_profile, total,
        coalesce(sum(amount) FILTER (kind = 'advance'), 0)::DECIMAL(28, 2) AS advance,
        coalesce(sum(amount) FILTER (kind = 'cash'), 0) AS handed_over,
        if(handed_over > 0 AND NOT returned, greatest(handed_over - change, 0), handed_over)::DECIMAL(28, 2) AS cash,
        coalesce(sum(amount) FILTER (kind = 'other'), 0)::DECIMAL(28, 2) AS other
    FROM ${submitted_invoices}
    LEFT JOIN ${ledger_payments} USING (invoice)
    GROUP BY invoice, pos_profile, total, returned, change
)
SELECT
    invoice, pos_profile AS branch, total AS grand_total, advance, cash, other,
    (total - advance - cash - other)::DECIMAL(28, 2) AS balance,
    CASE
        WHEN balance = 0 THEN 'settled'
        WHEN balance > 0 AND total > 0 OR balance < 0 AND total < 0 THEN 'open'
        ELSE 'overpaid'
    END AS status
FROM sums
