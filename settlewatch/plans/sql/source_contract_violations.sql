WITH pr AS (
  SELECT feed_id FROM (SELECT DISTINCT feed_id, invoice_id FROM payment_requests) t
  GROUP BY feed_id HAVING count(*) > 1
),
pc AS (
  SELECT feed_id FROM (
    SELECT DISTINCT feed_id, invoice_id,
           CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
                ELSE result_type END AS result_type
    FROM post_confirmations) t
  GROUP BY feed_id HAVING count(*) > 1
),
cc AS (
  SELECT feed_id FROM (SELECT DISTINCT feed_id, invoice_id, check_number FROM close_confirmations) t
  GROUP BY feed_id HAVING count(*) > 1
)
SELECT 'invoices' AS source, invoice_id AS key_value,
       CASE WHEN invoice_id IS NULL THEN 'missing invoice id' ELSE 'repeated invoice id' END AS problem
FROM invoices
GROUP BY invoice_id
HAVING invoice_id IS NULL OR count(*) > 1
UNION ALL SELECT 'payment_requests', CAST(feed_id AS VARCHAR), 'feed id in several groups' FROM pr
UNION ALL SELECT 'post_confirmations', CAST(feed_id AS VARCHAR), 'feed id in several groups' FROM pc
UNION ALL SELECT 'close_confirmations', CAST(feed_id AS VARCHAR), 'feed id in several groups' FROM cc
