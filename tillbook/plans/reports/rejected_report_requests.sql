SELECT
    request_id, report, requested_by,
    CASE
        WHEN report IN ('collection_ledger', 'collection_by_precedence', 'pos_tender_tree') THEN 'no_branch'
        ELSE 'unknown_report'
    END AS reason
FROM report_requests
ANTI JOIN ${report_request_scopes} USING (request_id)
