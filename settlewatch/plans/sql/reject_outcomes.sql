WITH posts AS (
  SELECT DISTINCT feed_id, invoice_id, file_name, file_created_at, isa, error_message,
    CASE WHEN lower(rtrim(result_type, ' ')) IN ('accept', 'reject') THEN lower(rtrim(result_type, ' ')) END AS result
  FROM post_confirmations
), accepts AS (SELECT DISTINCT invoice_id, file_created_at AS a FROM posts WHERE result = 'accept' AND file_created_at IS NOT NULL),
requests AS (SELECT DISTINCT invoice_id, file_created_at AS r FROM payment_requests WHERE file_created_at IS NOT NULL),
fates AS (
  SELECT p.invoice_id, p.error_message AS reason, p.file_created_at AS t, a, r
  FROM posts p
  ASOF LEFT JOIN accepts ON p.invoice_id = accepts.invoice_id AND p.file_created_at < a
  ASOF LEFT JOIN requests ON p.invoice_id = requests.invoice_id AND p.file_created_at < r
  WHERE result = 'reject' AND p.invoice_id IS NOT NULL AND p.file_created_at IS NOT NULL
)
SELECT reason, count(DISTINCT invoice_id) AS invoices, count(*) AS rejections,
  count(*) FILTER (a >= r) AS accepted_after_resend,
  count(*) FILTER (a IS NOT NULL AND (r IS NULL OR r > a)) AS accepted_without_resend,
  count(*) FILTER (a IS NULL AND r IS NOT NULL) AS resent_not_accepted,
  count(*) FILTER (a IS NULL AND r IS NULL) AS not_resent,
  quantile_cont(date_diff('day', t::DATE, a::DATE), 0.5)::DOUBLE AS median_days
FROM fates GROUP BY reason
