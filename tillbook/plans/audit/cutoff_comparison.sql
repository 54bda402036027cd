WITH candidates AS (
    SELECT
        pos_profile, day, total,
        posting_date = day AS by_date,
        posted_at BETWEEN day + INTERVAL 3 HOUR AND day + INTERVAL 27 HOUR AS by_0300,
        posted_at BETWEEN day + INTERVAL 4 HOUR AND day + INTERVAL 28 HOUR AS by_0400,
        posted_at = day + INTERVAL 27 HOUR AS ends_0300,
        posted_at = day + INTERVAL 28 HOUR AS ends_0400
    FROM (SELECT *, unnest([posting_date - 1, posting_date]) AS day FROM ${submitted_invoices})
)
SELECT
    pos_profile, day,
    sum(if(by_date, total, 0))::DECIMAL(28, 2) AS calendar_total,
    sum(if(by_0300, total, 0))::DECIMAL(28, 2) AS total_0300,
    sum(if(by_0400, total, 0))::DECIMAL(28, 2) AS total_0400,
    sum(if(ends_0300, total, 0))::DECIMAL(28, 2) AS shared_0300,
    sum(if(ends_0400, total, 0))::DECIMAL(28, 2) AS shared_0400
FROM candidates
WHERE by_date OR by_0300 OR by_0400
GROUP BY pos_profile, day
