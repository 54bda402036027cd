WITH states AS (
    SELECT
        name, change_id, modified, op = 'delete' AS deleted,
        CASE WHEN NOT deleted THEN struct_pack(
            customer, pos_profile, posting_date, posting_time, docstatus, is_pos, is_return,
            grand_total, paid_amount, change_amount
        ) END AS content
    FROM (SELECT *, 'original' AS op FROM invoices UNION BY NAME SELECT * FROM invoice_changes)
),
novel AS (
    SELECT *
    FROM states
    WINDOW in_order AS (PARTITION BY name ORDER BY change_id NULLS FIRST)
    QUALIFY if(deleted, NOT lag(deleted) OVER in_order, content IS DISTINCT FROM lag(content) OVER in_order)
)
SELECT
    name, row_number() OVER in_order::INT AS version, change_id, deleted,
    content.customer, content.pos_profile, content.posting_date, content.docstatus, content.grand_total,
    modified AS valid_from, lead(modified) OVER in_order AS valid_to, lead(name) OVER in_order IS NULL AS is_current
FROM novel
WINDOW in_order AS (PARTITION BY name ORDER BY change_id NULLS FIRST)
