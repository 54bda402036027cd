-- Allocations of submitted entries to existing orders.
SELECT
    o.name AS sales_order, o.customer, o.set_warehouse,
    e.name AS entry, e.payment_type, e.mode_of_payment AS mode, e.posting_date AS entry_date,
    coalesce(a.allocated_amount, 0)::DECIMAL(28, 2) AS amount
FROM allocations a
JOIN payment_entries e ON e.name = a.parent AND e.docstatus = 1
JOIN sales_orders o ON o.name = a.reference_name
WHERE a.reference_doctype = 'Sales Order'
