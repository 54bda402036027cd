WITH figures AS (
    SELECT
        'invoices' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls,
        coalesce(sum(grand_total), 0) AS amount_total,
        min(posting_date) AS first_date, max(posting_date) AS last_date
    FROM invoices t
    UNION ALL BY NAME
    SELECT
        'till_payments' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls,
        coalesce(sum(amount), 0) AS amount_total
    FROM till_payments t
    UNION ALL BY NAME
    SELECT
        'payment_entries' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls,
        min(posting_date) AS first_date, max(posting_date) AS last_date
    FROM payment_entries t
    UNION ALL BY NAME
    SELECT
        'allocations' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls,
        coalesce(sum(allocated_amount), 0) AS amount_total
    FROM allocations t
    UNION ALL BY NAME
    SELECT
        'sales_orders' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls
    FROM sales_orders t
    UNION ALL BY NAME
    SELECT
        'payment_modes' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls
    FROM payment_modes t
    UNION ALL BY NAME
    SELECT
        'branches' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls
    FROM branches t
    UNION ALL BY NAME
    SELECT
        'branch_users' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        sum(len([cell FOR cell IN json_extract(to_json(t), '$.*') IF cell = 'null'])) AS n_nulls
    FROM branch_users t
)
SELECT
    table_name, n_rows, n_distinct_rows, coalesce(n_nulls, 0)::BIGINT AS n_null_cells,
    amount_total::DECIMAL(28, 2) AS amount_total, first_date, last_date
FROM figures
