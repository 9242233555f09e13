WITH billed AS (
  SELECT *, translate(rtrim(carrier, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS c,
    translate(rtrim(invoice_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k,
    invoice_id IN (SELECT invoice_id FROM close_confirmations WHERE invoice_id IS NOT NULL) AS paid
  FROM invoices
  WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'cancelled' AND NOT coalesce(amount < 0, false)
)
SELECT invoice_id, min(invoice_id) OVER g AS group_id, carrier, invoice_key, status, amount, currency, paid,
  count(*) OVER g AS group_size, count(*) FILTER (paid) OVER g AS group_paid
FROM billed WHERE c <> '' AND k <> ''
WINDOW g AS (PARTITION BY c, k)
QUALIFY group_size > 1
