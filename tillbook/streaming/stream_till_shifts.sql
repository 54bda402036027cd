WITH rung_up AS (
    SELECT
        if(contains(invoice, '-'), regexp_extract(invoice, '(?s)^(.*)-', 1), invoice) AS series, posted_at, total
    FROM ${submitted_invoices}
    WHERE posted_at IS NOT NULL
),
pauses AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY series ORDER BY posted_at) AS pause FROM rung_up
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 90 MINUTE) OVER (PARTITION BY series ORDER BY posted_at) AS shift
    FROM pauses
)
SELECT
    series, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS n_invoices,
    sum(total)::DECIMAL(28, 2) AS grand_total
FROM numbered
GROUP BY series, shift
