-- Per month of failed payments: how many a success followed within 30 days.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST,
            subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL
    ) WHERE rn = 1
), f AS (
    SELECT CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
           EXISTS (SELECT 1 FROM p s WHERE s.subscription_id = p.subscription_id AND s.status = 'success'
                   AND s.date > p.date AND s.date <= p.date + INTERVAL 720 HOUR) AS recovered
    FROM p WHERE status = 'failed' AND date IS NOT NULL
)
SELECT month, count(*) AS failed, count(*) FILTER (WHERE recovered) AS recovered,
       count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate
FROM f GROUP BY month
