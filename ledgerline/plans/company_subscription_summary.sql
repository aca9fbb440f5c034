-- Per company: current subscriptions by validated status and plan.
WITH s AS (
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
SELECT company_id, count(*) AS subscriptions,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'terminated') AS terminated,
       count(*) FILTER (WHERE status IS NULL) AS invalid_status,
       count(*) FILTER (WHERE subscription_type = 'pro') AS pro,
       count(*) FILTER (WHERE subscription_type = 'started') AS started
FROM s WHERE company_id IS NOT NULL GROUP BY 1
