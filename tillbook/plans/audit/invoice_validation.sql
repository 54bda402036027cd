WITH checked AS (
    SELECT
        invoice, pos_profile,
        posted_at IS NULL AS untimed,
        NOT EXISTS (FROM branches WHERE name = pos_profile) AS unknown_branch,
        coalesce(customer, '') = '' AS no_customer,
        grand_total IS NULL AS no_total,
        NOT returned AND grand_total < 0 AS negative_sale,
        returned AND grand_total > 0 AS positive_return,
        paid <> (SELECT coalesce(sum(amount), 0) FROM ${own_till_rows} t WHERE t.invoice = i.invoice) AS paid_differs,
        NOT returned AND change > paid AS change_above_paid
    FROM ${submitted_invoices} i
)
SELECT invoice, rule, pos_profile
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (invoice, pos_profile)) INTO NAME rule VALUE is_broken)
WHERE is_broken
