WITH checks AS (
  SELECT DISTINCT invoice_id, check_number, paid_amount, paid_currency FROM close_confirmations
  QUALIFY feed_id = max(feed_id) OVER (PARTITION BY invoice_id, check_number)
), paid AS (
  SELECT invoice_id, sum(paid_amount) AS paid, bool_or(paid_amount IS NULL OR paid_currency IS NULL) AS unknown,
    list(DISTINCT paid_currency) AS currencies
  FROM checks GROUP BY invoice_id
), units AS (
  SELECT e.invoice_id, coalesce(company_code, '') AS company_code, business_unit
  FROM invoice_ext e
  JOIN invoice_master m ON m.master_node_id = e.node_id AND lower(rtrim(m.env_type, ' ')) = 'payment'
  JOIN invoice_ext c ON c.node_id = m.node_id
  JOIN payer_details p ON p.invoice_id = c.invoice_id
  JOIN freight_bills b ON b.bill_id = p.bill_id
  JOIN cost_allocations a ON a.bill_id = p.bill_id
  QUALIFY row_number() OVER (PARTITION BY e.invoice_id ORDER BY p.bill_id, a.company_code NULLS LAST,
    booking_tag NULLS LAST, business_unit NULLS LAST, account_number NULLS LAST, vendor_number NULLS LAST) = 1
), owed AS (
  SELECT i.*, CASE WHEN u.invoice_id IS NULL THEN '' ELSE u.company_code END AS company_code,
    CASE WHEN u.invoice_id IS NULL THEN '' ELSE u.business_unit END AS business_unit,
    amount IS NULL OR (p.invoice_id IS NOT NULL AND (i.currency IS NULL OR unknown OR currencies <> [i.currency])) AS unclear,
    amount - CASE WHEN p.invoice_id IS NULL OR unclear THEN 0 ELSE paid END AS owed
  FROM invoices i LEFT JOIN paid p USING (invoice_id) LEFT JOIN units u USING (invoice_id)
  WHERE lower(rtrim(status, ' ')) = 'open'
)
SELECT company_code, business_unit, currency, count(*) AS invoice_count,
  coalesce(sum(owed), 0)::DECIMAL(19, 4) AS owed_amount,
  coalesce(sum(owed) FILTER (due_at < {as_of}), 0)::DECIMAL(19, 4) AS overdue_amount,
  count(*) FILTER (unclear) AS unclear_count
FROM owed GROUP BY company_code, business_unit, currency
