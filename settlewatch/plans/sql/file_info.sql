SELECT feed_id, 'Filename: ' || file_name || ' - ISA: ' || isa AS forwarded_info FROM payment_requests
