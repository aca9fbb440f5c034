-- Subscriptions added, removed or changed between the two latest snapshot days.
WITH d AS (
    SELECT *, CAST(timezone('UTC', extraction_date) AS DATE) AS snap FROM raw_subscriptions
    WHERE subscription_id IS NOT NULL AND extraction_date IS NOT NULL
), days AS (
    SELECT max(snap) AS d2, (SELECT max(snap) FROM d WHERE snap < (SELECT max(snap) FROM d)) AS d1 FROM d
), states AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id, snap ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
        FROM d WHERE snap IN ((SELECT d1 FROM days), (SELECT d2 FROM days))
    ) WHERE rn = 1
), a AS (SELECT * FROM states WHERE snap = (SELECT d1 FROM days)
), b AS (SELECT * FROM states WHERE snap = (SELECT d2 FROM days))
SELECT coalesce(a.subscription_id, b.subscription_id) AS subscription_id,
       CASE WHEN a.subscription_id IS NULL THEN 'added'
            WHEN b.subscription_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.subscription_id = b.subscription_id
WHERE a.subscription_id IS NULL OR b.subscription_id IS NULL
   OR a.company_id IS DISTINCT FROM b.company_id OR a.status IS DISTINCT FROM b.status OR a.subscription_type IS DISTINCT FROM b.subscription_type OR a.billing_period IS DISTINCT FROM b.billing_period OR a.start_date IS DISTINCT FROM b.start_date OR a.end_date IS DISTINCT FROM b.end_date OR a.next_billing_date IS DISTINCT FROM b.next_billing_date
