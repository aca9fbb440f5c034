-- Current payments pointing at a subscription never seen in raw_subscriptions.
WITH p AS (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
)
SELECT subscription_payments_id, subscription_id FROM p
WHERE subscription_id IS NOT NULL
  AND subscription_id NOT IN (SELECT subscription_id FROM raw_subscriptions WHERE subscription_id IS NOT NULL)
