WITH applied AS (SELECT DISTINCT branch, entry FROM ${advances_applied} WHERE posted_at IS NOT NULL),
still_open AS (
    SELECT DISTINCT entry, b.warehouse
    FROM ${advances_received}
    ANTI JOIN applied USING (branch, entry)
    JOIN branches b ON b.name = branch
),
judged AS (
    SELECT
        e.name AS entry, e.posting_date, e.mode_of_payment, a.parent,
        if(a.parent IS NULL, NULL, coalesce(a.allocated_amount, 0)) AS amount,
        row_number() OVER (
            PARTITION BY e.name, a.reference_doctype, o.set_warehouse ORDER BY o.name DESC, amount DESC
        ) AS place,
        CASE
            WHEN a.parent IS NULL THEN 'no_allocation'
            WHEN a.reference_doctype = 'Sales Invoice' THEN CASE
                WHEN i.name IS NULL THEN 'unknown_document'
                WHEN i.docstatus IS DISTINCT FROM 1 THEN 'invoice_not_submitted'
                WHEN NOT EXISTS (FROM branches WHERE name = i.pos_profile) THEN 'invoice_of_no_branch'
                WHEN s.posted_at IS NULL THEN 'untimed_invoice'
            END
            WHEN a.reference_doctype = 'Sales Order' THEN CASE
                WHEN o.name IS NULL THEN 'unknown_document'
                WHEN NOT EXISTS (FROM branches WHERE warehouse = o.set_warehouse) THEN 'order_of_no_branch'
                WHEN e.posting_date IS NULL THEN 'undated_advance'
                WHEN still_open.entry IS NULL THEN 'rest_of_applied_advance'
                WHEN place > 1 THEN 'further_advance'
            END
            ELSE 'unknown_document'
        END AS reason
    FROM payment_entries e
    LEFT JOIN allocations a ON a.parent = e.name
    LEFT JOIN invoices i ON i.name = a.reference_name
    LEFT JOIN ${submitted_invoices} s ON s.invoice = a.reference_name
    LEFT JOIN sales_orders o ON o.name = a.reference_name
    LEFT JOIN still_open ON still_open.entry = e.name AND still_open.warehouse = o.set_warehouse
    WHERE e.docstatus = 1 AND e.payment_type = 'Receive'
)
SELECT
    entry, reason, posting_date, mode_of_payment, count(parent) AS n_allocations, sum(amount)::DECIMAL(28, 2) AS amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY entry, reason, posting_date, mode_of_payment
