WITH latest AS (
  SELECT invoice_id,
         CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
              ELSE result_type END AS result_type,
         max(feed_id) AS feed_id
  FROM post_confirmations
  GROUP BY 1, 2
),
dual AS (
  SELECT invoice_id FROM latest GROUP BY invoice_id HAVING count(*) > 1
)
SELECT l.invoice_id, l.result_type, l.feed_id
FROM latest l
WHERE NOT (coalesce(l.result_type = 'Reject', false)
           AND EXISTS (SELECT 1 FROM dual d WHERE d.invoice_id IS NOT DISTINCT FROM l.invoice_id))
