-- The invoices after the whole change feed.
WITH latest AS (
    SELECT * FROM invoice_changes QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM invoices WHERE name NOT IN (SELECT name FROM latest)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op), change_id AS last_change_id FROM latest WHERE op <> 'delete'
