WITH submitted AS ${submitted_invoices},
receipts AS (
    SELECT invoice, pos_profile, posting_date AS receipt_date, mode, 'till' AS source, amount
    FROM ${own_till_rows} JOIN submitted USING (invoice)
    UNION ALL
    SELECT
        invoice, pos_profile, entry_date, mode,
        coalesce(['prepaid', 'same_day', 'collected_later'][2 + sign(entry_date - posting_date)], 'undated'), amount
    FROM ${invoice_allocations} JOIN submitted USING (invoice)
)
SELECT
    pos_profile, receipt_date, mode AS mode_of_payment, source, count(*) AS n_receipts,
    count(DISTINCT invoice) AS n_invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM receipts
GROUP BY pos_profile, receipt_date, mode, source
