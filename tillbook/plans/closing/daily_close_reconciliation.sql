WITH invoice_lines AS (FROM ${tender_lines} UNION ALL BY NAME FROM ${advances_applied}),
figures AS (
    SELECT branch, total AS closed FROM ${daily_close}
    WHERE business_date BETWEEN '2026-01-01' AND '2026-06-30'
    UNION ALL BY NAME
    SELECT branch, amount AS in_ledger FROM ${collection_ledger}
    WHERE row_kind = 'summary' AND name = 'TOTAL'
    UNION ALL BY NAME
    SELECT branch, amount AS on_cutoff FROM invoice_lines
    WHERE posted_at::TIME = '04:00:00' AND posted_at::DATE BETWEEN '2026-01-02' AND '2026-06-30'
)
SELECT
    branch,
    coalesce(sum(closed), 0)::DECIMAL(28, 2) AS closes_total,
    coalesce(sum(on_cutoff), 0)::DECIMAL(28, 2) AS counted_twice,
    (closes_total - counted_twice - sum(in_ledger))::DECIMAL(28, 2) AS applied_on_other_days,
    sum(in_ledger)::DECIMAL(28, 2) AS ledger_total
FROM figures
GROUP BY branch
