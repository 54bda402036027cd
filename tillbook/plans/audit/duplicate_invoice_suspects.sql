SELECT
    invoice, lag(invoice) OVER alike AS previous_invoice, pos_profile, customer, grand_total,
    epoch_us(posted_at) - epoch_us(lag(posted_at) OVER alike) AS gap_micros
FROM ${submitted_invoices}
WHERE NOT returned AND posted_at IS NOT NULL AND pos_profile IS NOT NULL AND customer IS NOT NULL AND grand_total > 0
WINDOW alike AS (PARTITION BY pos_profile, customer, grand_total ORDER BY posted_at, invoice)
QUALIFY gap_micros <= 60000000
