WITH invoice_lines AS (
    SELECT branch, posted_at, label, amount, NULL AS entry FROM ${tender_lines}
    UNION ALL
    SELECT branch, posted_at, label, amount, entry FROM ${advances_applied}
),
dated AS (
    SELECT *
    FROM (SELECT *, unnest([posted_at::DATE - 1, posted_at::DATE]) AS business_date FROM invoice_lines)
    WHERE posted_at BETWEEN business_date + INTERVAL 4 HOUR AND business_date + INTERVAL 28 HOUR
),
all_lines AS (
    SELECT branch, business_date, label, amount FROM dated
    UNION ALL
    SELECT branch, entry_date, label, amount
    FROM ${advances_received} r
    WHERE entry_date IS NOT NULL
      AND NOT EXISTS (FROM dated d WHERE d.branch = r.branch AND d.business_date = r.entry_date AND d.entry = r.entry)
),
totals AS (
    SELECT
        branch, business_date,
        sum(amount) FILTER (label NOT LIKE 'Online Sales%' AND contains(label, 'Cash')) AS cash,
        sum(amount) FILTER (
            NOT regexp_matches(label, '^Online Sales|Cash|Sales Advance|^\w+ Sales( - Return)? - Credit Sale$')
        ) AS card,
        sum(amount)::DECIMAL(28, 2) AS total,
        round(total * 15 / 115, 2)::DECIMAL(28, 2) AS vat
    FROM all_lines
    GROUP BY branch, business_date
)
SELECT
    branch, business_date,
    coalesce(cash, 0)::DECIMAL(28, 2) AS total_cash, coalesce(card, 0)::DECIMAL(28, 2) AS total_card,
    (total - vat)::DECIMAL(28, 2) AS total_without_vat, vat, total
FROM totals
