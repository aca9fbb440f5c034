-- Changes of each subscription's monthly price from one month to the next.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST,
            company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
        FROM raw_subscriptions WHERE subscription_id IS NOT NULL
    ) WHERE rn = 1
), running AS (
    SELECT subscription_id, billing_period, unnest(generate_series(date_trunc('month', timezone('UTC', start_date)),
           CASE WHEN status = 'active' THEN TIMESTAMP '2024-09-01'
                WHEN status IN ('cancelled', 'terminated') AND end_date IS NOT NULL
                THEN least(date_trunc('month', timezone('UTC', end_date)) - INTERVAL 1 MONTH, TIMESTAMP '2024-09-01')
           END, INTERVAL 1 MONTH)) AS month
    FROM s
), priced AS (
    SELECT subscription_id, CAST(month AS DATE) AS month,
           (SELECT q.price FROM subscription_prices q
            WHERE q.subscription_id = running.subscription_id AND q.price IS NOT NULL
              AND timezone('UTC', q.valid_from) < running.month + INTERVAL 1 MONTH
            ORDER BY q.valid_from DESC, q.price_id DESC, q.price DESC LIMIT 1)
           / CASE billing_period WHEN 'month' THEN 1 WHEN 'annual' THEN 12 END AS price
    FROM running
), both_months AS (
    SELECT coalesce(c.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, b.price AS before, c.price AS now
    FROM (SELECT * FROM priced WHERE price IS NOT NULL) c
    FULL JOIN (SELECT * FROM priced WHERE price IS NOT NULL) b
      ON b.subscription_id = c.subscription_id AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = c.month
)
SELECT month, coalesce(sum(before), 0.0) AS opening, coalesce(sum(now) FILTER (WHERE before IS NULL), 0.0) AS new_revenue,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0.0) AS expansion,
       coalesce(sum(before - now) FILTER (WHERE now < before), 0.0) AS contraction,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0.0) AS churned, coalesce(sum(now), 0.0) AS closing
FROM both_months WHERE month <= DATE '2024-09-01' GROUP BY month
