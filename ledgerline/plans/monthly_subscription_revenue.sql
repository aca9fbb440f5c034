-- Revenue, tax and count of successful payments per UTC month.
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
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', date) AS DATE)) AS DATE) AS month, count(*) AS payments, sum(amount) AS revenue, sum(tax) AS tax
FROM p WHERE status = 'success' AND date IS NOT NULL GROUP BY 1
