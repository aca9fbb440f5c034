-- Cancelled and terminated subscriptions by the Sunday week they ended.
WITH current AS (
    SELECT CASE WHEN status IN ('active', 'cancelled', 'terminated') THEN status END AS status,
           CAST(timezone('UTC', start_date) AS DATE) AS start_day,
           CAST(timezone('UTC', end_date) AS DATE) AS end_day
    FROM (
SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
    FROM raw_subscriptions
) WHERE rn = 1
    )
)
SELECT CAST(year(end_day) AS BIGINT) AS year, CAST(strftime(end_day, '%U') AS BIGINT) AS week,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'terminated') AS terminated
FROM current
WHERE status IN ('cancelled', 'terminated') AND end_day IS NOT NULL
GROUP BY 1, 2
ORDER BY year DESC, week DESC
