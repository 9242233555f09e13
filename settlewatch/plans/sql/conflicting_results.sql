WITH latest AS (
  SELECT invoice_id,
         CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
              ELSE result_type END AS result_type
  FROM post_confirmations
  GROUP BY 1, 2
)
SELECT invoice_id, CAST(count(*) AS BIGINT) AS result_types
FROM latest
GROUP BY invoice_id
HAVING count(*) > 1
