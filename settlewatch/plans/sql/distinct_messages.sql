SELECT DISTINCT invoice_id, file_name, file_created_at, isa, transaction_key, request_currency FROM payment_requests
