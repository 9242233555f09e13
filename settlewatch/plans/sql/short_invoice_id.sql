SELECT invoice_id, substring(invoice_id, 8, 16) AS forwarded_invoice_id FROM invoices
