-- Current subscriptions pointing at a company never seen in raw_companies.
WITH s AS (
SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
    FROM raw_subscriptions
) WHERE rn = 1
)
SELECT subscription_id, company_id FROM s
WHERE company_id IS NOT NULL
  AND company_id NOT IN (SELECT company_id FROM raw_companies WHERE company_id IS NOT NULL)
