-- Per raw table: rows, distinct rows and exact copies.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)) AS BIGINT) AS duplicate_rows
FROM raw_users
UNION ALL
SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_companies)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_companies)) AS BIGINT) AS duplicate_rows
FROM raw_companies
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_subscriptions)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_subscriptions)) AS BIGINT) AS duplicate_rows
FROM raw_subscriptions
UNION ALL
SELECT 'subscription_payments' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_subscription_payments)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_subscription_payments)) AS BIGINT) AS duplicate_rows
FROM raw_subscription_payments
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_invoices)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_invoices)) AS BIGINT) AS duplicate_rows
FROM raw_invoices
