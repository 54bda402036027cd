WITH sums AS (
    SELECT pos_profile, mode_of_payment, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM till_payments JOIN ${submitted_invoices} ON invoice = parent
    GROUP BY pos_profile, mode_of_payment
)
SELECT
    sums.*,
    coalesce(m.type = 'Cash', false) AS by_type,
    coalesce(starts_with(mode_of_payment, 'Cash'), false) AS by_prefix,
    coalesce(contains(mode_of_payment, 'Cash'), false) AS by_substring,
    coalesce(mode_of_payment = CASE pos_profile
        WHEN 'Saihat' THEN 'Cash-Saihat' WHEN 'Faisaliya' THEN 'Cash-FA' WHEN 'Doha' THEN 'Cash-Doha'
    END, false) AS by_branch,
    by_type::INT + by_prefix::INT + by_substring::INT + by_branch::INT NOT IN (0, 4) AS disputed
FROM sums LEFT JOIN payment_modes m ON m.name = mode_of_payment
