SELECT invoice_id, CAST(date_diff('day', CAST(due_at AS DATE), {as_of}) AS INTEGER) AS days_past_due FROM invoices
