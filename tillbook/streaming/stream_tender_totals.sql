SELECT
    pos_profile, date_trunc('hour', posted_at) AS hour_start, mode AS mode_of_payment, count(*) AS n_rows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM ${own_till_rows} JOIN ${submitted_invoices} USING (invoice)
WHERE posted_at IS NOT NULL
GROUP BY pos_profile, hour_start, mode
