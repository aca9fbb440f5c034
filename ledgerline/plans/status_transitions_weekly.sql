-- Observed subscription status changes per calendar year and Sunday week of
-- the snapshot that first shows them; off-list statuses count as unknown.
WITH v AS (
    SELECT DISTINCT * FROM raw_subscriptions
    WHERE subscription_id IS NOT NULL AND extraction_date IS NOT NULL
), o AS (
    SELECT extraction_date,
           CASE WHEN lower(trim(status)) IN ('active', 'cancelled', 'terminated') THEN lower(trim(status)) END AS new_status,
           lag(CASE WHEN lower(trim(status)) IN ('active', 'cancelled', 'terminated') THEN lower(trim(status)) END) OVER w AS old_status,
           row_number() OVER w AS n
    FROM v
    WINDOW w AS (PARTITION BY subscription_id ORDER BY extraction_date ASC NULLS FIRST,
                 company_id ASC NULLS FIRST, status ASC NULLS FIRST, subscription_type ASC NULLS FIRST,
                 billing_period ASC NULLS FIRST, start_date ASC NULLS FIRST, end_date ASC NULLS FIRST,
                 next_billing_date ASC NULLS FIRST)
)
SELECT CAST(year(CAST(timezone('UTC', extraction_date) AS DATE)) AS BIGINT) AS year,
       CAST(strftime(CAST(timezone('UTC', extraction_date) AS DATE), '%U') AS BIGINT) AS week,
       old_status, new_status, count(*) AS transitions
FROM o
WHERE n > 1 AND old_status IS DISTINCT FROM new_status
GROUP BY 1, 2, 3, 4
ORDER BY year DESC, week DESC, old_status, new_status
