-- Recurring revenue per month, plan and billing cycle from agreed prices.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST,
            company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
        FROM raw_subscriptions WHERE subscription_id IS NOT NULL
    ) WHERE rn = 1
), bounds AS (
    SELECT subscription_id,
           CASE WHEN subscription_type IN ('started', 'pro') THEN subscription_type END AS subscription_type,
           CASE WHEN billing_period IN ('month', 'annual') THEN billing_period END AS billing_period,
           date_trunc('month', timezone('UTC', start_date)) AS first,
           CASE WHEN status = 'active' THEN TIMESTAMP '2024-09-01'
                WHEN status IN ('cancelled', 'terminated') AND end_date IS NOT NULL
                THEN least(date_trunc('month', timezone('UTC', end_date)) - INTERVAL 1 MONTH, TIMESTAMP '2024-09-01')
           END AS last
    FROM s
), running AS (
    SELECT *, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month
    FROM bounds WHERE first <= last
), priced AS (
    SELECT *, (SELECT q.price FROM subscription_prices q
               WHERE q.subscription_id = running.subscription_id AND q.price IS NOT NULL
                 AND timezone('UTC', q.valid_from) < running.month + INTERVAL 1 MONTH
               ORDER BY q.valid_from DESC, q.price_id DESC, q.price DESC LIMIT 1)
              / CASE billing_period WHEN 'month' THEN 1 WHEN 'annual' THEN 12 END AS monthly
    FROM running
)
SELECT CAST(month AS DATE) AS month, subscription_type, billing_period, count(*) AS subscriptions,
       count(*) FILTER (WHERE monthly IS NULL) AS unpriced, coalesce(sum(monthly), 0.0) AS recurring_revenue
FROM priced GROUP BY 1, 2, 3
