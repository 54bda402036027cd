WITH reports AS (SELECT name AS branch FROM branches),
tree_lines AS (SELECT *, invoice AS name FROM ${precedence_drilldown}),
tree_groups AS (
    SELECT
        *, replace(regexp_replace(label, '(?s)^.* - ', ''), ' (Return)', '') AS short_mode,
        CASE WHEN contains(short_mode, 'Cash') THEN 'cash' WHEN short_mode <> 'Credit Sale' THEN 'card' END AS bucket
    FROM ${precedence_groups}
)
SELECT * FROM ${tree_rows}
