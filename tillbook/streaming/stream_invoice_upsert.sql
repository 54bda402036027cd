SELECT
    pos_profile, posting_date, docstatus, count(*) AS n_invoices, count(last_change_id) AS n_changed,
    coalesce(sum(grand_total), 0)::DECIMAL(28, 2) AS grand_total
FROM ${changed_invoices}
GROUP BY pos_profile, posting_date, docstatus
