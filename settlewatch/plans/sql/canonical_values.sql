SELECT DISTINCT 'invoices.status' AS source, status AS raw_value,
       CASE WHEN lower(rtrim(status)) = 'open' THEN 'Open' ELSE status END AS canonical_value
FROM invoices WHERE status IS NOT NULL
UNION ALL
SELECT DISTINCT 'post_confirmations.result_type', result_type,
       CASE lower(rtrim(result_type)) WHEN 'accept' THEN 'Accept' WHEN 'reject' THEN 'Reject'
            ELSE result_type END
FROM post_confirmations WHERE result_type IS NOT NULL
UNION ALL
SELECT DISTINCT 'invoice_master.env_type', env_type,
       CASE WHEN lower(rtrim(env_type)) = 'payment' THEN 'Payment' ELSE env_type END
FROM invoice_master WHERE env_type IS NOT NULL
UNION ALL
SELECT DISTINCT 'review_overrides.issue_category', issue_category,
       CASE lower(rtrim(issue_category))
            WHEN 'no 824a or 824b received' THEN 'No 824A OR 824B Received'
            WHEN '824a received - reject' THEN '824A Received - Reject'
            WHEN '824a accept 824b not received' THEN '824A Accept 824B Not Received'
            WHEN '824b validation error' THEN '824B Validation Error'
            WHEN '824b not loaded' THEN '824B Not Loaded'
            ELSE issue_category END
FROM review_overrides WHERE issue_category IS NOT NULL
UNION ALL
SELECT DISTINCT 'review_overrides.owner_override', owner_override,
       CASE lower(rtrim(owner_override)) WHEN 'provider' THEN 'Provider'
            WHEN 'customer' THEN 'Customer' ELSE owner_override END
FROM review_overrides WHERE owner_override IS NOT NULL
