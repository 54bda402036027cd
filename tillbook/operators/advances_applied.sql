-- The ledger's lines for applied advances, for any date.
SELECT
    b.name AS branch, invoice, entry, o.name AS sales_order, posted_at,
    concat_ws(' - ', channel, CASE WHEN returned THEN 'Return' END, 'Sales Advance', coalesce(mode, 'None')) AS label,
    CASE WHEN returned AND total > 0 THEN -amount ELSE amount END AS amount
FROM ${invoice_allocations} a
JOIN ${submitted_invoices} i USING (invoice)
JOIN branches b ON b.name = i.pos_profile
JOIN sales_orders o ON o.name = a.cited_order AND o.set_warehouse = b.warehouse
