WITH sales AS (
    SELECT customer, any_value(total - paid + change) AS owed, coalesce(sum(amount), 0) AS came_in
    FROM ${submitted_invoices} LEFT JOIN ${invoice_allocations} USING (invoice)
    WHERE NOT returned AND total - paid + change > 0
    GROUP BY invoice, customer
)
SELECT
    customer, sum(owed)::DECIMAL(28, 2) AS credit, sum(came_in)::DECIMAL(28, 2) AS received,
    count(*) FILTER (owed > came_in) AS n_open,
    sum(if(owed > came_in, owed - came_in, 0))::DECIMAL(28, 2) AS open_amount,
    sum(if(owed > came_in, 0, came_in - owed))::DECIMAL(28, 2) AS overpaid
FROM sales
GROUP BY customer
