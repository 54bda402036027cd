WITH months AS (
    SELECT
        pos_profile, month, count(*) AS n_invoices,
        sum(if(returned, 0, total)) AS sales_total, sum(if(returned, abs(total), 0)) AS returns_total,
        sales_total - returns_total AS gross, round(gross * 15 / 115, 2)::DECIMAL(28, 2) AS vat, gross - vat AS net,
        sum(round(if(returned, -abs(total), total) * 15 / 115, 2)::DECIMAL(28, 2)) AS vat_by_invoice,
        vat - vat_by_invoice AS rounding_gap
    FROM ${submitted_invoices}
    WHERE posting_date IS NOT NULL
    GROUP BY pos_profile, month
)
SELECT pos_profile, month, n_invoices, COLUMNS(* EXCLUDE (pos_profile, month, n_invoices))::DECIMAL(28, 2) FROM months
