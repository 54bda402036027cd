-- Submitted invoices with the terms that the other definitions use.
SELECT
    name AS invoice, customer, pos_profile, posting_date, modified, is_pos,
    grand_total, paid_amount, change_amount,
    coalesce(is_return = 1, false) AS returned,
    coalesce(grand_total, 0)::DECIMAL(28, 2) AS total,
    coalesce(paid_amount, 0)::DECIMAL(28, 2) AS paid,
    coalesce(change_amount, 0)::DECIMAL(28, 2) AS change,
    date_trunc('month', posting_date)::DATE AS month,
    CASE
        WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
        WHEN customer = 'Walk-in Customer' THEN 'Counter Sales'
        ELSE 'Home Sales'
    END AS channel,
    coalesce(channel = 'Home Sales' AND customer <> 'Home Sales Customer', false) AS is_named,
    CASE
        WHEN regexp_full_match(posting_time, '([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
        THEN posting_date + try_cast(posting_time AS TIME)
    END AS posted_at,
    (posted_at - INTERVAL 4 HOUR)::DATE AS business_date
FROM invoices
WHERE docstatus = 1
