SELECT feed_id, invoice_id, file_name, file_created_at, isa, result_type, error_message FROM post_confirmations
