WITH movements AS (
    SELECT pos_profile, business_date, posted_at, invoice, if(returned, -abs(cash), cash - change) AS movement
    FROM ${submitted_invoices}
    JOIN (
        SELECT invoice, coalesce(sum(amount), 0) AS cash
        FROM ${own_till_rows}
        WHERE mode IN (SELECT name FROM payment_modes WHERE type = 'Cash')
        GROUP BY invoice
    ) USING (invoice)
    WHERE posted_at IS NOT NULL
),
readings AS (
    SELECT *, (sum(movement) OVER drawer)::DECIMAL(28, 2) AS balance
    FROM movements
    WINDOW drawer AS (PARTITION BY pos_profile, business_date ORDER BY posted_at, invoice)
)
SELECT
    pos_profile, business_date, count(*) AS n_invoices, last(balance ORDER BY posted_at, invoice) AS closing,
    max(balance) AS peak, min(balance) AS low, first(posted_at ORDER BY balance DESC, posted_at) AS peak_at
FROM readings
GROUP BY pos_profile, business_date
