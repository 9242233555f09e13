SELECT 'payment_requests' AS feed, invoice_id, CAST(NULL AS VARCHAR) AS group_value,
       max(feed_id) AS feed_id
FROM payment_requests GROUP BY invoice_id
UNION ALL
SELECT 'post_confirmations', invoice_id,
       CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
            ELSE result_type END,
       max(feed_id)
FROM post_confirmations GROUP BY 2, 3
UNION ALL
SELECT 'close_confirmations', invoice_id, check_number, max(feed_id)
FROM close_confirmations GROUP BY invoice_id, check_number
