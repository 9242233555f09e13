SELECT c.feed_id, c.invoice_id, c.file_name, c.check_number, e.error_message
FROM close_confirmations c
LEFT JOIN payment_errors e ON e.invoice_id = c.invoice_id AND e.file_name = c.file_name
