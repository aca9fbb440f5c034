-- Stored category values that validation discards in current rows.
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
)
SELECT 'subscriptions' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows
FROM s WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'terminated') GROUP BY 3
UNION ALL
SELECT 'subscriptions', 'subscription_type', subscription_type, count(*)
FROM s WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('started', 'pro') GROUP BY 3
UNION ALL
SELECT 'subscriptions', 'billing_period', billing_period, count(*)
FROM s WHERE billing_period IS NOT NULL AND billing_period NOT IN ('month', 'annual') GROUP BY 3
UNION ALL
SELECT 'subscription_payments', 'status', status, count(*)
FROM p WHERE status IS NOT NULL AND status NOT IN ('pending', 'success', 'failed') GROUP BY 3
