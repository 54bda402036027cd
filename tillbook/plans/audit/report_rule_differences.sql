WITH at_till AS (
    SELECT
        parent AS invoice, coalesce(sum(amount), 0) AS till_sum, count(DISTINCT [mode_of_payment]) AS n_modes,
        count(DISTINCT m.name) FILTER (m.type = 'Cash') AS n_cash_modes,
        coalesce(sum(amount) FILTER (NOT starts_with(mode_of_payment, 'Cash')), 0) AS noncash
    FROM till_payments LEFT JOIN payment_modes m ON m.name = mode_of_payment
    GROUP BY parent
),
by_entry AS (SELECT invoice, sum(amount) AS allocated FROM ${invoice_allocations} GROUP BY invoice),
valued AS (
    SELECT
        invoice, pos_profile, total,
        any_value(
            coalesce(allocated * coalesce(n_modes, 1), till_sum - change * n_cash_modes, total)
        ) AS precedence_amount,
        sum(CASE
            WHEN returned OR mode IS NULL THEN total
            WHEN starts_with(mode, 'Cash') THEN paid - change - noncash
            ELSE coalesce(amount, 0)
        END) AS pooled_amount,
        sum(if(mode IS NULL, total, coalesce(amount, 0) - change)) AS pos_amount
    FROM ${submitted_invoices}
    LEFT JOIN at_till USING (invoice)
    LEFT JOIN by_entry USING (invoice)
    LEFT JOIN ${own_till_rows} USING (invoice)
    GROUP BY invoice, pos_profile, total
)
SELECT invoice, pos_profile, total AS grand_total, COLUMNS('_amount$')::DECIMAL(28, 2)
FROM valued
WHERE precedence_amount <> total OR pooled_amount <> total OR pos_amount <> total
