WITH listed AS (
    SELECT
        label, i.invoice,
        CASE
            WHEN g.returned OR short_mode = 'Credit Sale' THEN grand_total
            WHEN till_row IS NULL THEN NULL
            WHEN starts_with(short_mode, 'Cash') THEN residual_cash
            ELSE t.amount
        END::DECIMAL(28, 2) AS amount
    FROM (SELECT *, unnest(return_flags) AS returned FROM ${pooled_labels}) g
    JOIN ${pooled_invoices} i USING (channel, returned)
    LEFT JOIN ${own_till_rows} t ON t.invoice = i.invoice AND t.mode = g.short_mode
    WHERE customer IS NOT NULL
)
SELECT * FROM listed WHERE amount <> 0
