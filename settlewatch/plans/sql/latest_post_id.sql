SELECT invoice_id,
       CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
            ELSE result_type END AS result_type,
       max(feed_id) AS feed_id
FROM post_confirmations
GROUP BY 1, 2
