SELECT
    branch, business_date,
    CASE WHEN o.total IS NULL THEN 'added' WHEN n.total IS NULL THEN 'removed' ELSE 'restated' END AS action,
    o.total_cash AS old_cash, n.total_cash AS new_cash,
    o.total_card AS old_card, n.total_card AS new_card,
    o.total AS old_total, n.total AS new_total
FROM ${daily_close} o
FULL JOIN ${restated_closes} n USING (branch, business_date)
WHERE o.total_cash IS DISTINCT FROM n.total_cash
   OR o.total_card IS DISTINCT FROM n.total_card
   OR o.total IS DISTINCT FROM n.total
