WITH kinds (report, single_branch, cutoff_hour) AS (
    VALUES
        ('collection_ledger', true, 4), ('collection_by_precedence', true, 4), ('pos_tender_tree', true, 0),
        ('collection_all_branches', false, 3), ('branch_invoice_register', false, 3), ('invoice_register', false, 0)
),
requests AS (
    SELECT
        request_id, report, single_branch,
        coalesce(nullif(pos_profile, ''), d.branch) AS one_branch,
        list_distinct([
            nullif(regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            FOR item IN string_split(pos_profile, ',')
        ]) AS names,
        coalesce(from_date, requested_at::DATE) + to_hours(cutoff_hour) AS window_start,
        coalesce(to_date, requested_at::DATE) + to_hours(24 + cutoff_hour)
            - to_microseconds(if(cutoff_hour = 0, 1, 0)) AS window_end
    FROM report_requests
    JOIN kinds USING (report)
    LEFT JOIN ${user_default_branch} d ON d.login = requested_by
)
SELECT request_id, one_branch AS branch, report, window_start, window_end
FROM requests
WHERE single_branch AND one_branch IS NOT NULL
UNION ALL
SELECT request_id, unnest(if(len(names) > 0, names, [NULL])), report, window_start, window_end
FROM requests
WHERE NOT single_branch
