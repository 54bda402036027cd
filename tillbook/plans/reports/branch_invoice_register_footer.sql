SELECT coalesce(sum(COLUMNS(* EXCLUDE (posting_date, pos_profile, invoice))), 0)::DECIMAL(28, 2)
FROM ${branch_invoice_register}
