SELECT * FROM ${changed_invoices}
