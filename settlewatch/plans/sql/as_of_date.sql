SELECT invoice_id, {as_of} AS as_of FROM invoices
