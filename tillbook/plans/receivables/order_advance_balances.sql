WITH kinds AS (
    SELECT
        cited_order AS sales_order, entry, entry_date, amount,
        if(invoice IN (SELECT name FROM invoices WHERE docstatus = 1), 'applied', 'stranded') AS kind
    FROM ${invoice_allocations}
    UNION ALL
    SELECT sales_order, entry, entry_date, amount, payment_type
    FROM ${order_allocations}
    WHERE payment_type IN ('Receive', 'Pay')
)
SELECT
    sales_order, customer, set_warehouse, count(DISTINCT entry) AS n_entries, min(entry_date) AS first_date,
    sum(if(kind = 'applied', amount, 0))::DECIMAL(28, 2) AS applied,
    sum(if(kind = 'stranded', amount, 0))::DECIMAL(28, 2) AS stranded,
    sum(if(kind = 'Receive', amount, 0))::DECIMAL(28, 2) AS unapplied,
    sum(if(kind = 'Pay', amount, 0))::DECIMAL(28, 2) AS refunded,
    (unapplied + stranded - refunded)::DECIMAL(28, 2) AS held
FROM kinds JOIN sales_orders ON name = sales_order
GROUP BY sales_order, customer, set_warehouse
