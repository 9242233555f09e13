SELECT r.*
FROM payment_requests r
JOIN (SELECT invoice_id, max(feed_id) AS feed_id FROM payment_requests GROUP BY invoice_id) m
  ON m.feed_id = r.feed_id AND m.invoice_id IS NOT DISTINCT FROM r.invoice_id
