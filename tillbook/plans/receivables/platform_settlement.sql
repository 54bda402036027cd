WITH sold AS (FROM ${submitted_invoices} WHERE channel = 'Online Sales'),
facts AS (
    SELECT customer, pos_profile, month, invoice, total, paid - change AS at_till FROM sold
    UNION ALL BY NAME
    SELECT customer, pos_profile, month, entry, amount, entry_date - posting_date AS days
    FROM sold JOIN ${invoice_allocations} USING (invoice)
)
SELECT
    customer AS platform, pos_profile, month, count(invoice) AS n_invoices,
    sum(total)::DECIMAL(28, 2) AS billed, sum(at_till)::DECIMAL(28, 2) AS paid_at_till,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid_out, count(DISTINCT entry) AS n_payouts,
    (billed - paid_at_till - paid_out)::DECIMAL(28, 2) AS outstanding,
    (sum(amount * days) FILTER (amount > 0))::DOUBLE
        / (sum(amount) FILTER (amount > 0 AND days IS NOT NULL))::DOUBLE AS mean_days_to_pay
FROM facts
GROUP BY customer, pos_profile, month
