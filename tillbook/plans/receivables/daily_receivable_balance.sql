WITH dated AS (FROM ${submitted_invoices} WHERE posting_date IS NOT NULL),
movements AS (
    SELECT pos_profile, posting_date AS moved_on, sum(total - paid + change) AS given, 0 AS taken
    FROM dated GROUP BY ALL
    UNION ALL
    SELECT pos_profile, entry_date, 0, sum(amount) FROM ${invoice_allocations} JOIN dated USING (invoice) GROUP BY ALL
),
calendar AS (
    SELECT name AS branch, unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM branches
)
SELECT
    branch, day,
    sum(if(moved_on < day, given - taken, 0))::DECIMAL(28, 2) AS opening,
    sum(if(moved_on = day, given, 0))::DECIMAL(28, 2) AS new_credit,
    sum(if(moved_on = day, taken, 0))::DECIMAL(28, 2) AS settled,
    (opening + new_credit - settled)::DECIMAL(28, 2) AS closing
FROM calendar LEFT JOIN movements ON pos_profile = branch
GROUP BY branch, day
