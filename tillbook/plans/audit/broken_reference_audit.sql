WITH broken (link, missing_name) AS (
    SELECT 'till_invoice', parent FROM till_payments
    ANTI JOIN invoices t ON t.name = parent WHERE parenttype = 'Sales Invoice'
    UNION ALL
    SELECT 'till_mode', mode_of_payment FROM till_payments
    ANTI JOIN payment_modes t ON t.name = mode_of_payment
    UNION ALL
    SELECT 'entry_mode', mode_of_payment FROM payment_entries
    ANTI JOIN payment_modes t ON t.name = mode_of_payment
    UNION ALL
    SELECT 'allocation_entry', parent FROM allocations
    ANTI JOIN payment_entries t ON t.name = parent
    UNION ALL
    SELECT 'allocation_invoice', reference_name FROM allocations
    ANTI JOIN invoices t ON t.name = reference_name WHERE reference_doctype = 'Sales Invoice'
    UNION ALL
    SELECT 'allocation_order', reference_name FROM allocations
    ANTI JOIN sales_orders t ON t.name = reference_name WHERE reference_doctype = 'Sales Order'
    UNION ALL
    SELECT 'voucher_order', advance_voucher_no FROM allocations
    ANTI JOIN sales_orders t ON t.name = advance_voucher_no WHERE advance_voucher_type = 'Sales Order'
    UNION ALL
    SELECT 'invoice_branch', pos_profile FROM invoices
    ANTI JOIN branches t ON t.name = pos_profile
)
SELECT link, missing_name, count(*) AS n_rows FROM broken GROUP BY ALL
