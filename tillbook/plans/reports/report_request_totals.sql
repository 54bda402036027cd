WITH scopes AS ${report_request_scopes},
submitted AS ${submitted_invoices},
candidates AS (
    SELECT * FROM scopes JOIN submitted ON pos_profile = branch
    UNION ALL
    SELECT * FROM scopes JOIN submitted ON posting_date BETWEEN window_start::DATE AND window_end::DATE
    WHERE branch IS NULL
),
selected AS (
    SELECT request_id, invoice, returned, total
    FROM candidates
    WHERE if(report IN ('invoice_register', 'pos_tender_tree'), posting_date, posted_at)
          BETWEEN window_start AND window_end
      AND (report <> 'pos_tender_tree' OR is_pos = 1)
)
SELECT
    request_id, report, count(invoice) AS n_invoices, count(*) FILTER (returned) AS n_returns,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS grand_total
FROM report_requests
LEFT JOIN selected USING (request_id)
WHERE report IN (
    'collection_ledger', 'collection_by_precedence', 'pos_tender_tree',
    'collection_all_branches', 'invoice_register', 'branch_invoice_register'
)
GROUP BY request_id, report
