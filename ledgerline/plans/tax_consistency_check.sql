-- Current payments whose amount is not tax plus the net amount.
WITH p AS (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
)
SELECT subscription_payments_id, amount, tax, total_excluding_tax,
       amount - tax - total_excluding_tax AS difference
FROM p
WHERE amount IS NOT NULL AND tax IS NOT NULL AND total_excluding_tax IS NOT NULL
  AND abs(amount - tax - total_excluding_tax) > 0.005
