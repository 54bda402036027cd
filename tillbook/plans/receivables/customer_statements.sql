WITH submitted AS ${submitted_invoices},
movements AS (
    SELECT customer, posting_date, 'invoice' AS kind, invoice AS document, total - paid + change AS amount
    FROM submitted
    UNION ALL
    SELECT customer, entry_date, 'payment', entry, -sum(amount)
    FROM ${invoice_allocations} JOIN submitted USING (invoice)
    GROUP BY customer, entry_date, entry
)
SELECT
    customer, row_number() OVER account AS line_no, posting_date, kind, document,
    amount::DECIMAL(28, 2) AS amount, (sum(amount) OVER account)::DECIMAL(28, 2) AS balance
FROM movements
WHERE customer IS NOT NULL AND amount <> 0
WINDOW account AS (PARTITION BY customer ORDER BY posting_date NULLS FIRST, kind = 'payment', document)
