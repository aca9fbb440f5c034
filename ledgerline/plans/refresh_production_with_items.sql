-- Production row counts including items flattened from current invoices.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
)
SELECT 'users' AS table_name, CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_users
UNION ALL
SELECT 'companies' AS table_name, CAST(count(DISTINCT company_id) + max(CASE WHEN company_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_companies
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(DISTINCT subscription_id) + max(CASE WHEN subscription_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_invoices
UNION ALL
SELECT 'subscription_payments' AS table_name, CAST(count(DISTINCT subscription_payments_id) + max(CASE WHEN subscription_payments_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscription_payments
UNION ALL
SELECT 'items', CAST(coalesce(sum(len(list_of_items)), 0) AS BIGINT) FROM i
