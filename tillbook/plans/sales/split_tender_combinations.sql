WITH used AS (
    SELECT invoice, coalesce(mode, 'None') AS tender
    FROM (FROM ${own_till_rows} UNION ALL BY NAME FROM ${invoice_allocations})
    GROUP BY invoice, tender
    HAVING sum(amount) > 0
),
sales AS (
    SELECT channel, total, coalesce(string_agg(tender, ' + ' ORDER BY tender), 'Credit Sale') AS combination
    FROM ${submitted_invoices} LEFT JOIN used USING (invoice)
    WHERE NOT returned
    GROUP BY invoice, channel, total
)
SELECT
    channel, combination, count(*) AS n_invoices, sum(total)::DECIMAL(28, 2) AS grand_total,
    count(*) / sum(count(*)) OVER (PARTITION BY channel) AS invoice_share
FROM sales
GROUP BY channel, combination
