WITH pairs AS ${precedence_pairs},
labels AS (
    SELECT DISTINCT
        branch, label, channel, returned,
        replace(regexp_replace(label, '(?s)^.* - ', ''), ' (Return)', '') AS short_mode
    FROM pairs
)
SELECT branch, g.label, invoice, sum(value)::DECIMAL(28, 2) AS amount
FROM labels g
JOIN pairs p USING (branch, channel, returned)
WHERE customer IS NOT NULL
  AND short_mode IN (entry_mode, till_mode, coalesce(entry_mode, till_mode, 'Credit Sale'))
GROUP BY branch, g.label, invoice
HAVING sum(value) <> 0
