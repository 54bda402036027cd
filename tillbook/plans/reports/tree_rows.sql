-- The rows of trees with a summary. The query around it supplies reports(branch),
-- tree_groups(branch, label, amount, bucket) and tree_lines(branch, label, name, invoice, amount).
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY branch ORDER BY label) AS group_ord FROM tree_groups
),
totals AS (
    SELECT
        branch, count(label) AS n_groups,
        coalesce(sum(amount) FILTER (bucket = 'cash' AND label NOT LIKE 'Online Sales%'), 0) AS cash,
        coalesce(sum(amount) FILTER (bucket = 'card' AND label NOT LIKE 'Online Sales%'), 0) AS card,
        coalesce(sum(amount), 0) AS total,
        round(total * 15 / 115, 2)::DECIMAL(28, 2) AS vat
    FROM reports LEFT JOIN tree_groups USING (branch)
    GROUP BY branch
),
all_rows AS (
    SELECT branch, 'group' AS row_kind, group_ord, 0 AS indent, label AS name, amount FROM numbered
    UNION ALL BY NAME
    SELECT branch, 'line' AS row_kind, group_ord, 1 AS indent, name, label AS parent, invoice, l.amount
    FROM tree_lines l JOIN numbered USING (branch, label)
    UNION ALL BY NAME
    SELECT
        branch, 'summary' AS row_kind, n_groups + unnest([1, 2, 3, 4, 5]) AS group_ord, 0 AS indent,
        unnest([
            'Total Cash (Counter + Home)', 'Total Card (Counter + Home)', 'Total W/O VAT', 'Total VAT (15%)', 'TOTAL'
        ]) AS name,
        unnest([cash, card, total - vat, vat, total]) AS amount
    FROM totals
)
SELECT branch, row_kind, group_ord::INT AS group_ord, indent, name, parent, invoice, amount::DECIMAL(28, 2) AS amount
FROM all_rows
