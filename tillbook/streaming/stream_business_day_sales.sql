SELECT
    pos_profile, business_date, channel, count(*) AS n_invoices,
    sum(if(returned, 0, total))::DECIMAL(28, 2) AS sales_total,
    sum(if(returned, abs(total), 0))::DECIMAL(28, 2) AS returns_total
FROM ${submitted_invoices}
WHERE posted_at IS NOT NULL
GROUP BY pos_profile, business_date, channel
