SELECT
    nullif(pos_profile, '') AS pos_profile, date_trunc('month', posting_date)::DATE AS month, count(*) AS n_invoices,
    coalesce(sum(COLUMNS(* EXCLUDE (posting_date, pos_profile, invoice))), 0)::DECIMAL(28, 2)
FROM ${invoice_register}
GROUP BY 1, 2
