-- Every export line with its fields and its status.
WITH objects AS (
    SELECT line_id, source_file, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS sent
    FROM invoice_exports
),
fields AS (
    SELECT
        line_id, source_file, sent,
        if(json_type(sent, 'name') = 'VARCHAR', sent ->> 'name', NULL) AS name,
        if(json_type(sent, 'customer') = 'VARCHAR', sent ->> 'customer', NULL) AS customer,
        if(json_type(sent, 'pos_profile') = 'VARCHAR', sent ->> 'pos_profile', NULL) AS pos_profile,
        try_cast(regexp_extract(sent ->> 'posting_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS posting_date,
        if(json_type(sent, 'posting_time') = 'VARCHAR', sent ->> 'posting_time', NULL) AS posting_time,
        try_cast(regexp_extract(sent ->> 'docstatus', '^-?\d+(\.0*)?$') AS INT) AS docstatus,
        try_cast(regexp_extract(sent ->> 'is_pos', '^-?\d+(\.0*)?$') AS INT) AS is_pos,
        try_cast(regexp_extract(sent ->> 'is_return', '^-?\d+(\.0*)?$') AS INT) AS is_return,
        try_cast(sent ->> 'grand_total' AS DECIMAL(18, 2)) AS grand_total,
        try_cast(sent ->> 'paid_amount' AS DECIMAL(18, 2)) AS paid_amount,
        try_cast(sent ->> 'change_amount' AS DECIMAL(18, 2)) AS change_amount
    FROM objects
),
judged AS (
    SELECT
        *,
        CASE
            WHEN sent IS NULL THEN 'unreadable'
            WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN posting_date IS NULL THEN 'bad_date'
            WHEN grand_total IS NULL THEN 'bad_total'
        END AS reason
    FROM fields
)
SELECT
    *, coalesce(reason, if(line_id = max(line_id) OVER (PARTITION BY name, reason), 'loaded', 'superseded')) AS status
FROM judged
