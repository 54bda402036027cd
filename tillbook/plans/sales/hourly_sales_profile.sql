SELECT
    pos_profile, isodow(business_date)::INT AS weekday, hour(posted_at)::INT AS hour, count(*) AS n_invoices,
    count(DISTINCT business_date) AS n_days, sum(total)::DECIMAL(28, 2) AS sales_total,
    count(*) / sum(count(*)) OVER (PARTITION BY pos_profile) AS invoice_share
FROM ${submitted_invoices}
WHERE NOT returned AND posted_at IS NOT NULL
GROUP BY pos_profile, weekday, hour
