-- Production row counts and the values validation turned NULL per table.
WITH s AS (
SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
    FROM raw_subscriptions
) WHERE rn = 1
), p AS (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
), counts AS (
SELECT 'users' AS table_name, CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_users
UNION ALL
SELECT 'companies' AS table_name, CAST(count(DISTINCT company_id) + max(CASE WHEN company_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_companies
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(DISTINCT subscription_id) + max(CASE WHEN subscription_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscriptions
UNION ALL
SELECT 'invoices' AS table_name, CAST(count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_invoices
UNION ALL
SELECT 'subscription_payments' AS table_name, CAST(count(DISTINCT subscription_payments_id) + max(CASE WHEN subscription_payments_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM raw_subscription_payments
), nulled AS (
    SELECT 'subscriptions' AS table_name,
           CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'terminated'))
              + count(*) FILTER (WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('started', 'pro'))
              + count(*) FILTER (WHERE billing_period IS NOT NULL AND billing_period NOT IN ('month', 'annual')) AS BIGINT) AS nulled_values
    FROM s
    UNION ALL
    SELECT 'subscription_payments',
           CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'success', 'failed')) AS BIGINT)
    FROM p
)
SELECT c.table_name, c.row_count, CAST(coalesce(n.nulled_values, 0) AS BIGINT) AS nulled_values
FROM counts c LEFT JOIN nulled n ON c.table_name = n.table_name
