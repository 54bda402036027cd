-- The daily closes over the invoices as they stand after the whole change feed.
WITH changed AS ${changed_invoices}
SELECT * FROM (WITH invoices AS (FROM changed) SELECT * FROM ${daily_close})
