-- Row counts of the seven staging tables after a first run: distinct keys
-- (NULL once) per entity, and child rows of every raw invoice row.
SELECT 'users' AS table_name, CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_users
UNION ALL
SELECT 'companies' AS table_name, CAST(count(DISTINCT company_id) + max(CASE WHEN company_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_companies
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(DISTINCT subscription_id) + max(CASE WHEN subscription_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscriptions
UNION ALL
SELECT 'subscription_payments' AS table_name, CAST(count(DISTINCT subscription_payments_id) + max(CASE WHEN subscription_payments_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscription_payments
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_invoices
UNION ALL
SELECT 'invoice_items', CAST(coalesce(sum(len(list_of_items)), 0) AS BIGINT) FROM raw_invoices
UNION ALL
SELECT 'invoice_payments', CAST(coalesce(sum(len(list_of_payments)), 0) AS BIGINT) FROM raw_invoices
