WITH reports AS (SELECT 'all' AS branch),
tree_lines AS (SELECT *, 'all' AS branch, invoice AS name FROM ${pooled_drilldown}),
tree_groups AS (
    SELECT
        'all' AS branch, label, amount,
        CASE WHEN starts_with(short_mode, 'Cash') THEN 'cash' WHEN short_mode <> 'Credit Sale' THEN 'card' END AS bucket
    FROM ${pooled_labels}
)
SELECT * EXCLUDE (branch) FROM ${tree_rows}
