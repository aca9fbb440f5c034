-- Per company: subscription revenue collected over current subscriptions.
WITH p AS (
    SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax,
           total_excluding_tax,
           CASE WHEN status IN ('pending', 'success', 'failed') THEN status END AS status
    FROM (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
    )
), s AS (
    SELECT subscription_id, company_id,
           CASE WHEN status IN ('active', 'cancelled', 'terminated') THEN status END AS status,
           CASE WHEN subscription_type IN ('started', 'pro') THEN subscription_type END AS subscription_type,
           CASE WHEN billing_period IN ('month', 'annual') THEN billing_period END AS billing_period,
           next_billing_date
    FROM (
SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
    FROM raw_subscriptions
) WHERE rn = 1
    )
)
SELECT s.company_id, count(DISTINCT p.subscription_id) AS subscriptions, count(*) AS payments,
       sum(p.amount) AS collected
FROM p JOIN s ON p.subscription_id = s.subscription_id
WHERE p.status = 'success' AND s.company_id IS NOT NULL
GROUP BY 1
