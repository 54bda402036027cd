SELECT
    pos_profile, mode_of_payment, month, count(*) AS n_rows, count(DISTINCT invoice) AS n_invoices,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM till_payments JOIN ${submitted_invoices} ON invoice = parent
WHERE mode_of_payment IN ('Cash-Saihat', 'Cash-FA', 'Cash-Doha', 'Card-SA', 'Card-FA', 'Card-DO')
  AND NOT list_contains(CASE pos_profile
      WHEN 'Saihat' THEN ['Cash-Saihat', 'Card-SA', 'Card-FA']
      WHEN 'Faisaliya' THEN ['Cash-FA', 'Card-FA']
      WHEN 'Doha' THEN ['Cash-Doha', 'Card-DO', 'Card-FA']
      ELSE []
  END, mode_of_payment)
GROUP BY pos_profile, mode_of_payment, month
