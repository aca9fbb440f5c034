-- Current payments far from their subscription's median amount.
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
), kept AS (
    SELECT subscription_payments_id, subscription_id, amount FROM p
    WHERE subscription_payments_id IS NOT NULL AND subscription_id IS NOT NULL AND amount IS NOT NULL
), med AS (
    SELECT subscription_id, median(amount) AS median_amount FROM kept GROUP BY 1
)
SELECT k.subscription_payments_id, k.subscription_id, k.amount, m.median_amount
FROM kept k JOIN med m ON k.subscription_id = m.subscription_id
WHERE (m.median_amount <> 0 AND sign(k.amount) * sign(m.median_amount) < 0)
   OR abs(k.amount) > 3 * abs(m.median_amount)
   OR abs(k.amount) < abs(m.median_amount) / 3
