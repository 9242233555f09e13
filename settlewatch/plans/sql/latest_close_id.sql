SELECT invoice_id, check_number, max(feed_id) AS feed_id FROM close_confirmations GROUP BY invoice_id, check_number
