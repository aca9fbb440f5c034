-- Daily counts of current payments by validated status (UTC day of date).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST,
                 billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST,
                 total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
)
SELECT CAST(timezone('UTC', date) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('pending', 'success', 'failed')) AS invalid
FROM ranked WHERE rn = 1 AND date IS NOT NULL
GROUP BY 1
