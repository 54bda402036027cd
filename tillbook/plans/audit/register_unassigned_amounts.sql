WITH summed AS (
    SELECT
        invoice, pos_profile, posting_date, coalesce(grand_total, 0) AS grand_total,
        list_sum([
            walkin_cash, walkin_card, home_cash, home_card, home_credit, hunger_station, keeta, jahez, to_you
        ])::DECIMAL(28, 2) AS assigned
    FROM ${branch_invoice_register}
),
modes AS (
    SELECT parent AS invoice, string_agg(DISTINCT mode_of_payment, '|' ORDER BY mode_of_payment) AS joined
    FROM till_payments
    GROUP BY parent
)
SELECT summed.*, (grand_total - assigned)::DECIMAL(28, 2) AS unassigned, coalesce(joined, '') AS till_modes
FROM summed LEFT JOIN modes USING (invoice)
WHERE grand_total <> assigned
