-- Successful payments of each subscription against the price agreed at the time.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL
    ) WHERE rn = 1
), priced AS (
    SELECT subscription_id, amount, (
        SELECT price FROM subscription_prices q
        WHERE q.subscription_id = p.subscription_id AND valid_from <= p.date AND price IS NOT NULL
        ORDER BY valid_from DESC, price_id DESC, price DESC LIMIT 1
    ) AS price
    FROM current p WHERE status = 'success' AND subscription_id IS NOT NULL AND date IS NOT NULL AND amount >= 0
)
SELECT subscription_id, count(*) AS payments, count(*) FILTER (WHERE price IS NULL) AS unpriced,
       coalesce(sum(price - amount) FILTER (WHERE price - amount > 0.005), 0) AS undercharged,
       coalesce(sum(amount - price) FILTER (WHERE amount - price > 0.005), 0) AS overcharged
FROM priced GROUP BY subscription_id
