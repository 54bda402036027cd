SELECT
    CASE grouping(pos_profile, posting_date) WHEN 0 THEN 'day' WHEN 1 THEN 'branch' ELSE 'all' END AS level,
    pos_profile, posting_date, count(*) AS n_invoices,
    coalesce(sum(COLUMNS(* EXCLUDE (posting_date, pos_profile, invoice))), 0)::DECIMAL(28, 2)
FROM ${branch_invoice_register}
GROUP BY ROLLUP (pos_profile, posting_date)
