WITH numbers AS (
    SELECT DISTINCT parts.series, parts.digits::BIGINT AS number
    FROM (SELECT regexp_extract(name, '(?s)^(.*)-([0-9]{1,18})$', ['series', 'digits']) AS parts FROM invoices)
    WHERE parts.digits <> ''
)
SELECT
    series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing
FROM numbers
QUALIFY n_missing > 0
