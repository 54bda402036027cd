WITH fund_amounts AS (
    SELECT customer, entry, entry_date, sum(amount) AS fund
    FROM ${order_allocations}
    WHERE payment_type = 'Receive'
    GROUP BY customer, entry, entry_date
),
debt_amounts AS (
    SELECT customer, invoice, posting_date, any_value(total - paid + change) - coalesce(sum(amount), 0) AS debt
    FROM ${submitted_invoices} LEFT JOIN ${invoice_allocations} USING (invoice)
    WHERE is_named AND NOT returned
    GROUP BY customer, invoice, posting_date
),
funds AS (
    SELECT *, sum(fund) OVER (PARTITION BY customer ORDER BY entry_date NULLS LAST, entry) AS fund_end
    FROM fund_amounts WHERE fund > 0
),
debts AS (
    SELECT *, sum(debt) OVER (PARTITION BY customer ORDER BY posting_date NULLS LAST, invoice) AS debt_end
    FROM debt_amounts WHERE debt > 0
)
SELECT
    customer, entry, invoice,
    (least(fund_end, debt_end) - greatest(fund_end - fund, debt_end - debt))::DECIMAL(28, 2) AS amount
FROM funds JOIN debts USING (customer)
WHERE amount > 0
