-- The printed lines of the per-branch trees that the query around it supplies as `tree`.
WITH header (place, name, caption) AS (
    VALUES
        (1, 'TOTAL', 'Total Sales (With VAT)'),
        (2, 'Total Cash (Counter + Home)', 'Total Cash'),
        (3, 'Total Card (Counter + Home)', 'Total Card')
)
SELECT branch, place::BIGINT AS line_no, 'header' AS section, caption, amount::VARCHAR AS amount_text
FROM tree JOIN header USING (name)
WHERE row_kind = 'summary'
UNION ALL
SELECT
    branch, 3 + row_number() OVER (PARTITION BY branch ORDER BY group_ord, indent, name, amount),
    row_kind, name, coalesce(amount, 0)::VARCHAR
FROM tree
