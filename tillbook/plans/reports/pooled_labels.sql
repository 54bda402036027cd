-- The groups of the all-branches report, with the parts of their labels.
WITH items AS (
    SELECT
        channel, returned,
        channel || ' - ' || coalesce(mode, 'Credit Sale') || if(returned, ' (Return)', '') AS label,
        CASE
            WHEN returned OR mode IS NULL THEN grand_total
            WHEN starts_with(mode, 'Cash') THEN residual_cash
            ELSE amount
        END AS value
    FROM ${pooled_invoices}
    LEFT JOIN ${own_till_rows} USING (invoice)
)
SELECT
    label, channel, list(DISTINCT returned) AS return_flags, sum(value)::DECIMAL(28, 2) AS amount,
    replace(regexp_replace(label, '(?s)^.* - ', ''), ' (Return)', '') AS short_mode
FROM items
GROUP BY label, channel
