-- Raw rows without their record key, per table.
SELECT 'users' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS null_key_rows,
       count(*) AS total_rows
FROM raw_users
UNION ALL
SELECT 'companies' AS table_name, count(*) FILTER (WHERE company_id IS NULL) AS null_key_rows,
       count(*) AS total_rows
FROM raw_companies
UNION ALL
SELECT 'subscriptions' AS table_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_key_rows,
       count(*) AS total_rows
FROM raw_subscriptions
UNION ALL
SELECT 'subscription_payments' AS table_name, count(*) FILTER (WHERE subscription_payments_id IS NULL) AS null_key_rows,
       count(*) AS total_rows
FROM raw_subscription_payments
UNION ALL
SELECT 'invoices' AS table_name, count(*) FILTER (WHERE invoice_id IS NULL) AS null_key_rows,
       count(*) AS total_rows
FROM raw_invoices
