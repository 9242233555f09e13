SELECT feed_id, CAST(file_created_at AS DATE) AS forwarded_date FROM payment_requests
