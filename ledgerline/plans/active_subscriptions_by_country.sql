-- Active subscriptions per company country and plan.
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
), c AS (
SELECT company_id, owner, company_name, country, state, currency, email, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_id
        ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM raw_companies
) WHERE rn = 1
)
SELECT c.country, s.subscription_type, count(*) AS subscriptions
FROM s LEFT JOIN c ON s.company_id = c.company_id
WHERE s.status = 'active'
GROUP BY 1, 2
