WITH kept AS (
    SELECT
        pos_profile AS branch, customer, count(*) AS n_invoices,
        sum(if(returned, -abs(total), total))::DECIMAL(28, 2) AS net_sales, max(posting_date) AS last_date
    FROM ${submitted_invoices}
    WHERE is_named AND pos_profile IN (SELECT name FROM branches)
    GROUP BY pos_profile, customer
    HAVING net_sales > 0
)
SELECT
    branch, row_number() OVER (PARTITION BY branch ORDER BY net_sales DESC, customer)::INT AS place,
    customer, n_invoices, net_sales, last_date,
    net_sales::DOUBLE / (sum(net_sales) OVER (PARTITION BY branch))::DOUBLE AS share
FROM kept
QUALIFY place <= 10
