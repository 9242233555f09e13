SELECT feed_id, file_name, CASE WHEN file_name IS NOT NULL THEN 'YES' ELSE 'NO' END AS post_received FROM post_confirmations
