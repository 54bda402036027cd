SELECT branch, label, sum(value)::DECIMAL(28, 2) AS amount
FROM ${precedence_pairs}
GROUP BY branch, label
