WITH items AS (
    SELECT
        pos_profile AS branch, invoice, returned, grand_total, coalesce(mode, 'Credit Sale') AS tender,
        CASE customer
            WHEN 'Home Sales Customer' THEN 'Home Sales'
            WHEN 'Walk-in Customer' THEN 'Counter Sales'
            ELSE 'Online Sales'
        END || ' - ' || tender || if(returned, ' (Return)', '') AS label,
        if(mode IS NULL, total, coalesce(amount, 0) - change) AS value
    FROM ${submitted_invoices}
    LEFT JOIN ${own_till_rows} USING (invoice)
    WHERE is_pos = 1
      AND posting_date BETWEEN '2026-01-01' AND '2026-06-30'
      AND pos_profile IN (SELECT name FROM branches)
),
tree_groups AS (
    SELECT
        branch, label, returned AS of_returns, sum(value) AS amount,
        replace(regexp_replace(label, '(?s)^.* - ', ''), ' (Return)', '') AS short_mode,
        row_number() OVER (PARTITION BY branch ORDER BY returned, label)::INT AS group_ord
    FROM items
    GROUP BY branch, returned, label
)
SELECT
    branch, 'group' AS row_kind, group_ord, 0 AS indent, label AS name, NULL AS parent, NULL AS invoice,
    amount::DECIMAL(28, 2) AS amount
FROM tree_groups
UNION ALL
SELECT g.branch, 'line', group_ord, 1, invoice, g.label, invoice, grand_total
FROM tree_groups g
JOIN items i ON i.branch = g.branch AND i.returned = g.of_returns AND i.tender = g.short_mode
