-- The till rows that were recorded as the payments of a sales invoice.
SELECT parent AS invoice, mode_of_payment AS mode, amount, name AS till_row
FROM till_payments
WHERE parenttype = 'Sales Invoice' AND parentfield = 'payments'
