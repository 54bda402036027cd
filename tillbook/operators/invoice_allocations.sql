-- Allocations of submitted entries to invoices, with the order that they cite.
SELECT
    a.reference_name AS invoice, e.name AS entry, e.mode_of_payment AS mode, e.posting_date AS entry_date,
    a.allocated_amount, coalesce(a.allocated_amount, 0)::DECIMAL(28, 2) AS amount,
    CASE WHEN a.advance_voucher_type = 'Sales Order' THEN a.advance_voucher_no END AS cited_order
FROM allocations a
JOIN payment_entries e ON e.name = a.parent AND e.docstatus = 1
WHERE a.reference_doctype = 'Sales Invoice'
