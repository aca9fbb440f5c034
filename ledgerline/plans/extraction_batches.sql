-- Rows and keys landed per raw table and UTC extraction day.
SELECT 'users' AS table_name, CAST(timezone('UTC', extraction_date) AS DATE) AS extraction_day,
       count(*) AS rows, count(DISTINCT user_id) AS distinct_keys,
       count(*) FILTER (WHERE user_id IS NULL) AS null_keys
FROM raw_users GROUP BY 2
UNION ALL
SELECT 'companies' AS table_name, CAST(timezone('UTC', extraction_date) AS DATE) AS extraction_day,
       count(*) AS rows, count(DISTINCT company_id) AS distinct_keys,
       count(*) FILTER (WHERE company_id IS NULL) AS null_keys
FROM raw_companies GROUP BY 2
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(timezone('UTC', extraction_date) AS DATE) AS extraction_day,
       count(*) AS rows, count(DISTINCT subscription_id) AS distinct_keys,
       count(*) FILTER (WHERE subscription_id IS NULL) AS null_keys
FROM raw_subscriptions GROUP BY 2
UNION ALL
SELECT 'subscription_payments' AS table_name, CAST(timezone('UTC', extraction_date) AS DATE) AS extraction_day,
       count(*) AS rows, count(DISTINCT subscription_payments_id) AS distinct_keys,
       count(*) FILTER (WHERE subscription_payments_id IS NULL) AS null_keys
FROM raw_subscription_payments GROUP BY 2
UNION ALL
SELECT 'invoices' AS table_name, CAST(timezone('UTC', extraction_date) AS DATE) AS extraction_day,
       count(*) AS rows, count(DISTINCT invoice_id) AS distinct_keys,
       count(*) FILTER (WHERE invoice_id IS NULL) AS null_keys
FROM raw_invoices GROUP BY 2
