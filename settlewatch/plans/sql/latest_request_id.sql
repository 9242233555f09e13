SELECT invoice_id, max(feed_id) AS feed_id FROM payment_requests GROUP BY invoice_id
