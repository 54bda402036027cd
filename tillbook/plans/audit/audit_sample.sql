WITH sized AS (
    SELECT
        pos_profile AS branch, invoice, grand_total, (abs(total) * 100)::BIGINT AS cents,
        (sum(cents) OVER (PARTITION BY pos_profile ORDER BY invoice) - cents)::BIGINT AS first_cent
    FROM ${submitted_invoices}
    WHERE grand_total <> 0 AND pos_profile IN (SELECT name FROM branches)
),
picks AS (
    SELECT branch, (2 * unnest(range(60)) + 1) * all_cents // 120 AS cent
    FROM (SELECT branch, sum(cents) AS all_cents FROM sized GROUP BY branch)
)
SELECT branch, invoice, grand_total, first_cent, count(*)::INT AS hits
FROM sized JOIN picks USING (branch)
WHERE cent >= first_cent AND cent < first_cent + cents
GROUP BY branch, invoice, grand_total, first_cent
