WITH days AS (
    SELECT
        pos_profile, business_date, sum(amount)::DECIMAL(28, 2) AS takings,
        ((sum(if(m.type = 'Cash', amount, 0)) * 1000000)::HUGEINT // (takings * 100)::HUGEINT)::INT AS cash_bp
    FROM ${own_till_rows}
    JOIN ${submitted_invoices} USING (invoice)
    LEFT JOIN payment_modes m ON m.name = mode
    WHERE amount > 0 AND NOT returned AND posted_at IS NOT NULL
    GROUP BY pos_profile, business_date
),
centred AS (
    SELECT
        *, count(*) OVER (PARTITION BY pos_profile) AS n_days,
        list_sort(list(cash_bp) OVER (PARTITION BY pos_profile))[(n_days + 1) // 2] AS median_bp
    FROM days
)
SELECT
    pos_profile, business_date, takings, cash_bp, median_bp,
    list_sort(list(abs(cash_bp - median_bp)) OVER (PARTITION BY pos_profile))[(n_days + 1) // 2] AS spread_bp,
    n_days >= 14 AND spread_bp > 0 AND abs(cash_bp - median_bp) > 5 * spread_bp AS is_outlier
FROM centred
