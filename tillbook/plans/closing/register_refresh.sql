WITH changed AS ${changed_invoices},
stored AS ${invoice_register},
refreshed AS (WITH invoices AS (FROM changed) SELECT * FROM ${invoice_register})
SELECT invoice, if(invoice IN (SELECT invoice FROM stored), 'update', 'insert') AS action, * EXCLUDE (invoice)
FROM (FROM refreshed EXCEPT FROM stored)
UNION ALL
SELECT invoice, 'delete', * EXCLUDE (invoice)
FROM stored ANTI JOIN refreshed USING (invoice)
