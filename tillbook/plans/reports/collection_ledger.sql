WITH reports AS (SELECT name AS branch FROM branches),
tree_lines AS (
    SELECT branch, label, invoice AS name, invoice, amount FROM ${ledger_tender_lines}
    UNION ALL
    SELECT branch, label, sales_order, NULL, amount FROM ${applied_advances}
    UNION ALL
    SELECT branch, label, sales_order, NULL, amount FROM ${open_advances}
),
tree_groups AS (
    SELECT
        branch, label, sum(amount) AS amount,
        CASE
            WHEN contains(label, 'Cash') THEN 'cash'
            WHEN NOT regexp_matches(label, 'Sales Advance|^\w+ Sales( - Return)? - Credit Sale$') THEN 'card'
        END AS bucket
    FROM tree_lines
    GROUP BY branch, label
)
SELECT * FROM ${tree_rows}
