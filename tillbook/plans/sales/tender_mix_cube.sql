WITH takings AS (
    SELECT
        *,
        CASE
            WHEN starts_with(mode, 'Cash') THEN 'Cash'
            WHEN regexp_matches(mode, '^(Card|Mada|Visa)') THEN 'Card'
            ELSE mode
        END AS family
    FROM ${own_till_rows} JOIN ${submitted_invoices} USING (invoice)
)
SELECT
    grouping(pos_profile, month, channel, family)::INT AS level, pos_profile, month, channel, family,
    count(*) AS n_rows, count(DISTINCT invoice) AS n_invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM takings
GROUP BY CUBE (pos_profile, month, channel, family)
HAVING count(*) > 0
