-- Per subscription: failed and decided payments, longest failure run.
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
), kept AS (
    SELECT * FROM p
    WHERE subscription_payments_id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND status IN ('success', 'failed')
), islands AS (
    SELECT subscription_id, status,
           row_number() OVER (PARTITION BY subscription_id ORDER BY date, subscription_payments_id)
         - row_number() OVER (PARTITION BY subscription_id, status ORDER BY date, subscription_payments_id) AS g
    FROM kept
), runs AS (
    SELECT subscription_id, status, g, count(*) AS n FROM islands GROUP BY 1, 2, 3
)
SELECT subscription_id,
       CAST(sum(n) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(sum(n) AS BIGINT) AS total,
       CAST(max(n) FILTER (WHERE status = 'failed') AS BIGINT) AS longest_failed_streak
FROM runs GROUP BY 1 HAVING sum(n) FILTER (WHERE status = 'failed') > 0
