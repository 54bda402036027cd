-- Every payment of a submitted invoice, as an 'advance', as 'cash' or as 'other'.
WITH payments AS (
    SELECT parent AS invoice, mode_of_payment AS mode, coalesce(amount, 0) AS amount FROM till_payments
    UNION ALL BY NAME
    SELECT invoice, mode, amount, cited_order FROM ${invoice_allocations}
)
SELECT
    p.invoice, coalesce(p.mode, 'None') AS mode, p.amount,
    CASE WHEN o.set_warehouse = b.warehouse THEN 'advance' WHEN m.type = 'Cash' THEN 'cash' ELSE 'other' END AS kind
FROM payments p
JOIN ${submitted_invoices} i USING (invoice)
LEFT JOIN branches b ON b.name = i.pos_profile
LEFT JOIN sales_orders o ON o.name = p.cited_order
LEFT JOIN payment_modes m ON m.name = p.mode
