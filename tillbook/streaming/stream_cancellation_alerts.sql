WITH watched AS (
    SELECT invoice, pos_profile, sum(amount)::DECIMAL(28, 2) AS cash_amount
    FROM ${submitted_invoices} JOIN ${own_till_rows} USING (invoice)
    WHERE NOT returned AND mode IN (SELECT name FROM payment_modes WHERE type = 'Cash')
    GROUP BY invoice, pos_profile
    HAVING cash_amount > 0
)
SELECT w.*, change_id, if(op = 'delete', 'deleted', 'cancelled') AS reason, modified AS voided_at
FROM watched w JOIN invoice_changes ON name = invoice
WHERE op = 'delete' OR docstatus = 2
QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY change_id) = 1
