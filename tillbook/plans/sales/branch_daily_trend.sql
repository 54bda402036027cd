WITH daily AS (
    SELECT pos_profile, business_date AS sold_on, sum(if(returned, -abs(total), total)) AS amount
    FROM ${submitted_invoices}
    GROUP BY ALL
),
calendar AS (
    SELECT name AS branch, unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM branches
),
figures AS (
    SELECT
        branch, day AS business_date,
        sum(if(sold_on = day, amount, 0))::DECIMAL(28, 2) AS net_sales,
        sum(if(sold_on = day - 7, amount, 0))::DECIMAL(28, 2) AS week_before,
        sum(if(sold_on BETWEEN day - 6 AND day, amount, 0))::DECIMAL(28, 2) AS last_7_days,
        sum(if(sold_on BETWEEN date_trunc('month', day) AND day, amount, 0))::DECIMAL(28, 2) AS month_to_date
    FROM calendar LEFT JOIN daily ON pos_profile = branch
    GROUP BY branch, day
)
SELECT
    *,
    1 + (
        SELECT count(*) FROM figures o WHERE o.business_date = f.business_date AND o.net_sales > f.net_sales
    )::INT AS day_rank
FROM figures f
