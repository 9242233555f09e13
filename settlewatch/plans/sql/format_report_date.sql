SELECT invoice_id, strftime(CAST(due_at AS DATE), '%m-%d-%Y') AS due_text FROM invoices
