-- Stored weekly churn report over production subscriptions.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST,
                 status DESC NULLS LAST, subscription_type DESC NULLS LAST,
                 billing_period DESC NULLS LAST, start_date DESC NULLS LAST,
                 end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
    FROM raw_subscriptions
), current AS (
    SELECT CASE WHEN status IN ('active', 'cancelled', 'terminated') THEN status END AS status,
           CAST(timezone('UTC', start_date) AS DATE) AS start_day
    FROM ranked WHERE rn = 1
)
SELECT CAST(year(start_day) AS BIGINT) AS year,
       CAST(strftime(start_day, '%U') AS BIGINT) AS week,
       count(*) FILTER (WHERE status = 'active') AS total_new_subscriptions,
       count(*) FILTER (WHERE status = 'cancelled') AS total_cancelled_subscriptions,
       count(*) FILTER (WHERE status = 'terminated') AS total_terminated_subscriptions
FROM current
WHERE start_day IS NOT NULL
GROUP BY 1, 2
ORDER BY year DESC, week DESC
