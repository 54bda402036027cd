WITH payments AS (
    SELECT name, unnest(elements) AS payment, generate_subscripts(elements, 1)::INT AS position
    FROM (SELECT name, json_extract(sent, '$.payments[*]') AS elements FROM ${export_lines} WHERE status = 'loaded')
)
SELECT
    name AS parent, position, 'Sales Invoice' AS parenttype, 'payments' AS parentfield,
    if(json_type(payment, 'mode_of_payment') = 'VARCHAR', payment ->> 'mode_of_payment', NULL) AS mode_of_payment,
    try_cast(payment ->> 'amount' AS DECIMAL(18, 2)) AS amount
FROM payments
