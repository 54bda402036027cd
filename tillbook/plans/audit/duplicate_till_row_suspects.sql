WITH marked AS (
    SELECT *, amount <> 0 AND row_number() OVER (PARTITION BY invoice, mode, amount) > 1 AS is_repeat
    FROM ${own_till_rows}
)
SELECT
    invoice, pos_profile, count(*) FILTER (is_repeat) AS n_repeats,
    (sum(amount) FILTER (is_repeat))::DECIMAL(28, 2) AS repeated_amount,
    paid <> sum(amount) AND paid = sum(amount) - repeated_amount AS confirmed
FROM marked JOIN ${submitted_invoices} USING (invoice)
GROUP BY invoice, pos_profile, paid
HAVING n_repeats > 0
